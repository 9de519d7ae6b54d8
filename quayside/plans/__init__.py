"""Scheduler entry points. Each task reads data, applies operators and updates warehouse tables."""
