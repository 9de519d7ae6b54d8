"""Readers for databases, web services and delivered files."""
