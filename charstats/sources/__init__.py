"""Sources: Parquet tables of text and folder scans of files."""
from charstats.sources.ranges import read_ranges
from charstats.sources.tables import read_table

__all__ = [
    "read_ranges",
    "read_table",
]
