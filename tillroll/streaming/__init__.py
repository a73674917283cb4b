"""Structured Streaming jobs over arriving invoice lines."""
