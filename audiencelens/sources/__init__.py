"""Declared schemas and readers for the raw tables, and table writers."""
