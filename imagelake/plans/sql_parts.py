"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The jobs' reference SQL (constants named ``*_SQL`` beside each job) restates
what each job returns over the same tables, registered as views under their
names; tests compare job and SQL results.  These fragments spell the common
rules once: the ``*.jpg`` scan rule, the URI key, vector validity, norms,
folders, the index entries and their cells.
"""

from __future__ import annotations

ROOT = "file:/lake/images/"


def uri(col: str) -> str:
    """Scanned path to the embedding table's key."""
    return (f"regexp_replace(replace(replace(replace({col}, '%', '%25'), ' ', '%20'), '#', '%23'),"
            f" '^file:/', 'file:///')")


def folder(col: str) -> str:
    return f"regexp_extract({col}, '^(.*)/[^/]*$', 1)"


def scan_rule(path: str = "path", length: str = '"length"', root: str = ROOT) -> str:
    rel = f"substr({path}, {len(root) + 1})"
    return (f"({path} LIKE '{root}%' AND regexp_matches({path}, '/[^/]*\\.jpg$')"
            f" AND {length} > 0 AND NOT regexp_matches({rel}, '(^|/)[_.]'))")


def valid(col: str, dim: int = 512) -> str:
    return (f"coalesce({col} IS NOT NULL AND len({col}) = {dim} AND NOT "
            f"list_bool_or(list_transform({col}, lambda x: x IS NULL OR isnan(x) OR isinf(x))),"
            f" false)")


def bad_element(col: str) -> str:
    return (f"coalesce(list_bool_or(list_transform({col}, lambda x: x IS NULL OR isnan(x) OR "
            f"isinf(x))), false)")


def norm(col: str) -> str:
    return f"sqrt(list_sum(list_transform({col}, lambda x: x::DOUBLE * x::DOUBLE)))"


def dist(a: str, b: str) -> str:
    return f"list_distance({a}::DOUBLE[], {b}::DOUBLE[])"


SCANNED = f"SELECT * FROM image_files WHERE {scan_rule()}"

# Per file_path, the valid row with the largest id.
CORPUS = f"""
SELECT file_path, id, clip_embeddings FROM image_embeddings
WHERE file_path IS NOT NULL AND {valid('clip_embeddings')}
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY id DESC) = 1
"""

VALID_QUERIES = f"""
SELECT DISTINCT request_id, query_vector FROM search_requests WHERE {valid('query_vector')}
"""


def cells_of(rel: str, vec: str = "clip_embeddings", keep: str = "*") -> str:
    """Each row of ``rel`` with its nearest centroid cell (ties to the lower cell)."""
    return f"""
SELECT {keep}, cell, cell_distance FROM (
  SELECT r.*, c.cell, {dist(f'r.{vec}', 'c.centroid')} AS cell_distance,
         row_number() OVER (PARTITION BY r.__rid ORDER BY {dist(f'r.{vec}', 'c.centroid')}, c.cell) AS __o
  FROM (SELECT *, row_number() OVER () AS __rid FROM ({rel})) r, index_centroids c)
WHERE __o = 1
"""


# Order of a key's changes: highest version, delete first at equal version,
# then the largest id, then by content (non-null, longer, larger vector).
CHANGE_ORDER = """_commit_version DESC, (_change_type = 'delete') DESC, id DESC,
  (clip_embeddings IS NOT NULL) DESC, len(clip_embeddings) DESC NULLS LAST,
  clip_embeddings DESC NULLS LAST"""

# Feed rows whose change decides their key.
DECISIVE = f"""
SELECT * FROM embedding_changes
WHERE _change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY {CHANGE_ORDER}) = 1
"""
