"""Table schemas, readers and writers.

Tables live in a folder as ``<name>.parquet`` (one file or a folder of files). Readers apply the
declared schema, so a file whose types drift fails at read time instead of giving wrong answers.
"""

from staylens.sources.tables import (
    CONTACTS_SCHEMA,
    CONTACT_DERIVED,
    COUNTRIES_SCHEMA,
    ENRICHED_CONTACT_COLUMNS,
    ENRICHED_SEARCH_COLUMNS,
    LISTINGS_SCHEMA,
    SEARCHES_SCHEMA,
    SEARCH_DERIVED,
    add_columns,
    read_catalog_table,
    read_contacts,
    read_countries,
    read_listings,
    read_searches,
    read_table,
    table_path,
)
from staylens.sources.storage import new_folder, read_written, scratch_root, write_table

__all__ = [
    "CONTACTS_SCHEMA",
    "CONTACT_DERIVED",
    "COUNTRIES_SCHEMA",
    "ENRICHED_CONTACT_COLUMNS",
    "ENRICHED_SEARCH_COLUMNS",
    "LISTINGS_SCHEMA",
    "SEARCHES_SCHEMA",
    "SEARCH_DERIVED",
    "add_columns",
    "new_folder",
    "read_catalog_table",
    "read_contacts",
    "read_countries",
    "read_listings",
    "read_searches",
    "read_table",
    "read_written",
    "scratch_root",
    "table_path",
    "write_table",
]
