"""Reading extracts, landing CSV files and replacing stored tables."""

from starload.sources.schemas import FULL_TABLES, GENRE_FLAGS, GENRES, source_schema, star_schema
from starload.sources.snapshots import DayInputs, SourceFolder, extract_delta, extract_full

__all__ = [
    "FULL_TABLES",
    "GENRES",
    "GENRE_FLAGS",
    "DayInputs",
    "SourceFolder",
    "extract_delta",
    "extract_full",
    "source_schema",
    "star_schema",
]
