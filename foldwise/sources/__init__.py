"""Reading input tables and writing results."""

from foldwise.sources.tables import read_table

__all__ = ["read_table"]
