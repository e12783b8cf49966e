"""Incremental jobs over arriving posts."""
