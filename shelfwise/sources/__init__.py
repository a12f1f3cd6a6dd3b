"""Reading and writing the retail tables."""

from shelfwise.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
