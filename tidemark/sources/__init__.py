"""Readers, writers and table creation."""

from tidemark.sources.tables import TableRoot, read_table

__all__ = ["TableRoot", "read_table"]
