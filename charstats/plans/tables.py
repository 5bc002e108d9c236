"""Names of the tables that the corpus queries read."""

from __future__ import annotations

CORPUS_LINES = "corpus_lines"
CORPUS_FILES = "corpus_files"
CORPUS_BLOBS = "corpus_blobs"
SAVED_COUNTS = "saved_counts"
LETTER_PARTIALS = "letter_partials"
LINE_VERSIONS = "line_versions"
DOCUMENTS = "documents"
PAGES = "pages"
CONVERSATIONS = "conversations"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
