"""Recurring loads implemented as Structured Streaming queries that resume from a checkpoint."""
