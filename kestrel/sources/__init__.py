"""Readers and writers. Every reader declares its schema, so no scan is spent on
inference and a changed input fails loudly instead of silently retyping a column."""

from kestrel.sources.tables import (
    AD_SPEND_SCHEMA,
    BANK_CONTACTS_SCHEMA,
    FLOWER_MEASURES_SCHEMA,
    LIBSVM_LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    SURVEY_RESPONSES_SCHEMA,
    TAG_LINES_SCHEMA,
    VECTOR_LINES_SCHEMA,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "AD_SPEND_SCHEMA",
    "BANK_CONTACTS_SCHEMA",
    "FLOWER_MEASURES_SCHEMA",
    "LIBSVM_LINES_SCHEMA",
    "MOVIES_SCHEMA",
    "RATINGS_SCHEMA",
    "SURVEY_RESPONSES_SCHEMA",
    "TAG_LINES_SCHEMA",
    "VECTOR_LINES_SCHEMA",
    "read_table",
    "table_path",
    "write_table",
]
