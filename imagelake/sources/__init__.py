"""Sources and sinks: folder scans, listings, managed tables."""

from imagelake.sources.files import (BINARY_FILE_SCHEMA, list_images, list_listing,
                                     read_images, scan_images, scan_listing, with_file_path,
                                     with_row_id)
from imagelake.sources.tables import read_parquet, read_table, save_table

__all__ = [
    "BINARY_FILE_SCHEMA", "list_images", "list_listing", "read_images", "read_parquet",
    "read_table",
    "save_table", "scan_images", "scan_listing", "with_file_path", "with_row_id",
]
