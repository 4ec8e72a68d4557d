"""Readers for the landed tables and the raw extracts (pages, grids, boards)."""

from rollcall.sources.tables import read_table

__all__ = ["read_table"]
