"""Column expressions: URI keys, folders, scan rules, vector checks, distances."""

from imagelake.functions.paths import (extension, file_name, file_uri, folder_of,
                                       glob_to_regex, scan_rule)
from imagelake.functions.vectors import (dot, has_bad_element, is_valid_vector,
                                         is_zero_vector, l2_distance, l2_norm,
                                         normalized, vector_status)

__all__ = [
    "dot", "extension", "file_name", "file_uri", "folder_of", "glob_to_regex",
    "has_bad_element", "is_valid_vector", "is_zero_vector", "l2_distance", "l2_norm",
    "normalized", "scan_rule", "vector_status",
]
