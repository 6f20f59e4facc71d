"""Table readers and feed file writers."""

from gemline.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
