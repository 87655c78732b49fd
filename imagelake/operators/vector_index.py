"""Cell-partitioned vector index and similarity search.

Layout
------
An index version is a folder holding

- ``entries``: one row per key (key, vector, metadata, ``cell``, distance to the
  cell's centroid), written partitioned by ``cell`` so that a search reads only
  the cells it probes;
- ``centroids``: the cell reference points;
- ``cells``: per-cell entry count, radii, and the least and greatest value of each
  metadata column (a few bytes per cell);
- ``layout``: the names of key, vector and metadata and the schema of the entries, so
  that an index is opened by its path alone, whatever its key type and metadata.

Search
------
Queries are routed to cells; each (cell, entry block, query block) group is
cogrouped and scored with numpy, and only each query's best rows of a group
leave it, so the shuffle carries ``k`` rows per query per group rather than all
pairs.  Hot cells are split into entry blocks and busy cells into query blocks
(salting), so no group grows with the data.  The final top-k per query is a
window over those pre-aggregated rows.

``exact=True`` returns the true top-k for any data: after a first round over
the nearest cells, the k-th best score bounds what an unprobed cell could hold
(triangle inequality for L2 and cosine, Cauchy-Schwarz for dot product), and a
second round probes exactly the cells that could still improve the answer.
``exact=False`` probes a fixed number of nearest cells, the inverted-file
approximation.

Scores are computed in double.  Candidates are preselected with BLAS and then
rescored one pair at a time with correctly rounded sums, so equal vectors give
bit-equal scores and ties break on the entry key in code-point order.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from imagelake.session import cut_lineage, small_frame

METRICS = ("l2", "cosine", "dot")

# Bounds on what is broadcast or collected: the cell table is small by design.
MAX_CELLS = 1 << 16
MAX_CENTROID_BYTES = 256 << 20

# Group sizes for the cogrouped scoring (rows of each side per group).
ENTRY_BLOCK = 4096
QUERY_BLOCK = 1024

# Numbers in a matrix of distances, whatever the sizes of batches and groups.
MATRIX = 1 << 20

# Up to so many vectors are scored one by one, more together.
FEW = 16

_RELATIVE_SLACK = 1e-9


# --------------------------------------------------------------------------
# centroids and cell assignment
# --------------------------------------------------------------------------

@dataclass
class Centroids:
    cells: np.ndarray       # int32, ascending
    vectors: np.ndarray     # float64 (n_cells, dim)

    @property
    def unit(self) -> np.ndarray:
        norms = np.linalg.norm(self.vectors, axis=1, keepdims=True)
        return np.divide(self.vectors, norms, out=np.zeros_like(self.vectors), where=norms > 0)


def collect_centroids(df: DataFrame, cell: str = "cell", vector: str = "centroid") -> Centroids:
    """Load a centroid table (one row per cell) after checking that it is small."""
    rows = (df.select(F.col(cell).cast("int").alias("cell"),
                      F.col(vector).cast("array<double>").alias("v"))
            .limit(MAX_CELLS + 1).collect())
    if not rows:
        raise ValueError("the centroid table is empty")
    if len(rows) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} cells are not supported")
    rows = sorted(rows, key=lambda r: r["cell"])
    vectors = np.array([r["v"] for r in rows], dtype=np.float64)
    if vectors.nbytes > MAX_CENTROID_BYTES:
        raise ValueError("centroids are too large to broadcast")
    return Centroids(np.array([r["cell"] for r in rows], dtype=np.int32), vectors)


def centroids_frame(spark: SparkSession, c: Centroids) -> DataFrame:
    pdf = pd.DataFrame({"cell": c.cells.astype("int32"), "centroid": list(c.vectors)})
    return small_frame(spark, pdf, "cell int, centroid array<double>")


def _stack(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def _sq_dist(V: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared L2 distances (n, m), chunked, via the difference form."""
    out = np.empty((V.shape[0], C.shape[0]), dtype=np.float64)
    step = max(1, (1 << 22) // max(1, C.size))
    for s in range(0, V.shape[0], step):
        d = V[s:s + step, None, :] - C[None, :, :]
        out[s:s + step] = np.einsum("ijk,ijk->ij", d, d)
    return out


def _near_sq_dist(V: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared L2 distances (n, m) by a matrix product, many times faster for long vectors,
    and by how much those of each row may be off."""
    v, c = np.einsum("ij,ij->i", V, V), np.einsum("ij,ij->i", C, C)
    D = V @ C.T
    D *= -2.0
    D += v[:, None]
    D += c
    return D, 1e-12 * (v + c.max(initial=0.0))


def _nearest(V: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``C`` for each of ``V`` (ties to the first) and its squared distance."""
    best, least = np.empty(len(V), np.int64), np.empty(len(V))
    step = max(1, MATRIX // max(1, len(C)))
    for s in range(0, len(V), step):
        D, off = _near_sq_dist(V[s:s + step], C)
        close = D <= (D.min(axis=1) + 2 * off)[:, None]
        for i, few in enumerate(close, s):
            few = np.flatnonzero(few)
            exact = _sq_dist(V[i:i + 1], C[few])[0]
            best[i], least[i] = few[exact.argmin()], exact.min()
    return best, least


def _unit_distances(V: np.ndarray, U: np.ndarray, best: np.ndarray) -> np.ndarray:
    """From the unit vector of each of ``V`` to its row ``best`` of ``U``, a part at a time."""
    out = np.empty(len(V))
    step = max(1, MATRIX // 4 // max(1, V.shape[1]))
    for s in range(0, len(V), step):
        part = V[s:s + step]
        norms = np.linalg.norm(part, axis=1, keepdims=True)
        units = np.divide(part, norms, out=np.zeros_like(part), where=norms > 0)
        out[s:s + step] = np.sqrt(((units - U[best[s:s + step]]) ** 2).sum(axis=1))
    return out


ASSIGN_TYPE = StructType([
    StructField("cell", IntegerType()),
    StructField("cell_distance", DoubleType()),
    StructField("unit_distance", DoubleType()),
])


def assign_cells(df: DataFrame, vector: str, centroids: Centroids,
                 prefix: str = "") -> DataFrame:
    """Add the nearest cell (ties to the lower cell), the L2 distance to its
    centroid and the distance between the unit vectors (used by cosine bounds)."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((centroids.cells, centroids.vectors, centroids.unit))

    @F.pandas_udf(ASSIGN_TYPE)
    def nearest(vecs: pd.Series) -> pd.DataFrame:
        cells, C, U = bc.value
        V = _stack(vecs.values)
        if len(V) == 0:
            return pd.DataFrame({"cell": pd.Series([], dtype="int32"),
                                 "cell_distance": pd.Series([], dtype="float64"),
                                 "unit_distance": pd.Series([], dtype="float64")})
        best, least = _nearest(V, C)
        return pd.DataFrame({"cell": cells[best].astype("int32"),
                             "cell_distance": np.sqrt(least),
                             "unit_distance": _unit_distances(V, U, best)})

    tmp = "__assign"
    out = df.withColumn(tmp, nearest(F.col(vector)))
    return out.select(*df.columns,
                      F.col(f"{tmp}.cell").alias(prefix + "cell"),
                      F.col(f"{tmp}.cell_distance").alias(prefix + "cell_distance"),
                      F.col(f"{tmp}.unit_distance").alias(prefix + "unit_distance"))


def nearest_cells(df: DataFrame, vector: str, centroids: Centroids, n: int | str,
                  output: str = "probe_cells") -> DataFrame:
    """The ``n`` cells whose centroids are nearest each vector (ties to the
    lower cell), nearest first; ``n`` may be a column name."""
    bc = df.sparkSession.sparkContext.broadcast((centroids.cells, centroids.vectors))

    @F.pandas_udf(ArrayType(IntegerType()))
    def probe(vecs: pd.Series, ns: pd.Series) -> pd.Series:
        cells, C = bc.value
        V = _stack(vecs.values)
        if len(V) == 0:
            return pd.Series([], dtype=object)
        D = _sq_dist(V, C)
        order = np.lexsort((np.broadcast_to(cells, D.shape), D), axis=1)
        return pd.Series([cells[order[i, :max(0, int(ns.iloc[i]))]].tolist()
                          for i in range(len(V))])

    ncol = F.col(n) if isinstance(n, str) else F.lit(int(n))
    return df.withColumn(output, probe(F.col(vector), ncol.cast("int")))


# --------------------------------------------------------------------------
# index versions
# --------------------------------------------------------------------------

def entries_schema(key: str = "file_path", vector: str = "clip_embeddings") -> str:
    """Declared schema of the entries of an index that is synced by file path (an
    emptied index has no files to infer it from)."""
    return (f"`{key}` string, `{vector}` array<float>, id bigint, cell_distance double, "
            f"unit_distance double, cell int")


@dataclass
class CellIndex:
    path: str
    key: str
    vector: str
    metadata: tuple[str, ...]
    centroids: Centroids
    stats: pd.DataFrame      # cell, entries, radius, unit_radius (non-empty cells)
    # For a versioned index: the version folder holding each non-empty cell's
    # files (a sync rewrites only the cells it touches).  None: all under ``path``.
    homes: dict[int, str] | None = None
    schema: StructType | None = None    # of the entries; None: as ``entries_schema`` says
    within: dict[str, tuple] | None = None   # only entries with metadata in these ranges

    def entries(self, spark: SparkSession) -> DataFrame:
        if not self.homes:
            entries = read_entries(spark, self.path, self.key, self.vector, self.schema)
            if not self.within:
                return entries
            # The cells left are partitions; the ranges reach the scan as filters too.
            return entries.where(F.col("cell").isin([int(c) for c in self.stats["cell"]])
                                 & _in_ranges(self.within))
        by_home: dict[str, list[int]] = {}
        for cell, home in self.homes.items():
            by_home.setdefault(home, []).append(int(cell))
        # One scan per home folder, pruned to its cells' partitions.
        parts = [read_entries(spark, home, self.key, self.vector)
                 .where(F.col("cell").isin(sorted(cells)))
                 for home, cells in sorted(by_home.items())]
        return reduce(DataFrame.unionByName, parts)

    def cell_counts(self) -> dict[int, int]:
        """Entries per non-empty cell (from the stats collected at open)."""
        return {int(c): int(n) for c, n in zip(self.stats["cell"], self.stats["entries"])}

    def cells_frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CELLS_SCHEMA).parquet(f"{self.path}/cells")


    def filtered(self, spark: SparkSession, **within: tuple) -> CellIndex:
        """This index with only the entries whose metadata lie in the given ranges:
        ``modificationTime=(earliest, None)``; both ends count, None is open, and a null
        is in no range.  Cells that can hold none are known from their least and greatest
        values and not read; in the others matching entries are counted without reading
        vectors.  Searches then rank matching entries only."""
        unknown = set(within) - set(self.metadata)
        if unknown or self.schema is None:
            raise ValueError(f"not stored as metadata: {sorted(unknown or within)}")
        cells = spark.read.schema(_ranges_schema(self.schema, self.metadata)).parquet(f"{self.path}/cells")
        for column, (low, high) in within.items():
            cells = cells.where((F.lit(True) if low is None else F.col(f"greatest_{column}") >= low)
                                & (F.lit(True) if high is None else F.col(f"least_{column}") <= high))
        possible = [r.cell for r in cells.select("cell").collect()]
        stats = self.stats[self.stats["cell"].isin(possible)]
        out = replace(self, stats=stats, within=within)
        matching = out.entries(spark).groupBy("cell").agg(F.count("*").alias("n")).collect()
        counts = stats["cell"].map({r.cell: r.n for r in matching})
        return replace(out, stats=stats.assign(entries=counts).dropna(subset="entries").astype({"entries": "int64"}))


def _in_ranges(within: dict[str, tuple]) -> Column:
    out = F.lit(True)
    for column, (low, high) in within.items():
        out = out & F.col(column).isNotNull()
        if low is not None:
            out = out & (F.col(column) >= low)
        if high is not None:
            out = out & (F.col(column) <= high)
    return out


CELLS_SCHEMA = "cell int, entries bigint, radius double, unit_radius double"


def _ranges_schema(entries: StructType, metadata: tuple[str, ...]) -> StructType:
    """The part of the cell table that holds the ranges of metadata."""
    return StructType([StructField("cell", IntegerType()), *[
        StructField(f"{end}_{m}", entries[m].dataType) for m in metadata for end in ("least", "greatest")]])


def read_entries(spark: SparkSession, path: str, key: str = "file_path",
                 vector: str = "clip_embeddings", schema: StructType | None = None) -> DataFrame:
    return spark.read.schema(schema or entries_schema(key, vector)).parquet(f"{path}/entries")


def write_index(entries: DataFrame, centroids: Centroids, path: str, key: str = "file_path",
                vector: str = "clip_embeddings", metadata: tuple[str, ...] = ("id",),
                assigned: bool = False) -> CellIndex:
    """Assign cells (unless already assigned), write the entries partitioned by
    cell, then the centroids and per-cell stats.  Range partitioning on
    (cell, key) gives evenly sized files and splits a hot cell over several
    writers.  The key may have any type that sorts; metadata may be anything that
    sorts, and is returned by searches that ask for it."""
    spark = entries.sparkSession
    metadata = tuple(m for m in metadata if m != key)
    if any(entries.schema[c].dataType.typeName() == "binary" for c in metadata):
        raise ValueError("binary metadata is not stored in the index; store a path instead")
    df = entries if assigned else assign_cells(entries, vector, centroids)
    cols = [key, vector, *metadata, "cell", "cell_distance", "unit_distance"]
    (df.select(*cols).repartitionByRange("cell", key)
     .write.mode("errorifexists").partitionBy("cell").parquet(f"{path}/entries"))
    schema = StructType([StructField(f.name, f.dataType) for f in df.select(*cols).schema
                         if f.name != "cell"] + [StructField("cell", IntegerType())])
    layout = {"key": key, "vector": vector, "metadata": metadata, "schema": schema.jsonValue()}
    small_frame(spark, pd.DataFrame({"value": [json.dumps(layout)]}), "value string").write.mode(
        "errorifexists").text(f"{path}/layout")
    written = read_entries(spark, path, key, vector, schema)
    stats_df = written.groupBy("cell").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("cell_distance").alias("radius"),
        F.max("unit_distance").alias("unit_radius"),
        *[end(m).alias(f"{name}_{m}") for m in metadata
          for name, end in (("least", F.min), ("greatest", F.max))])
    stats_df.coalesce(1).write.mode("errorifexists").parquet(f"{path}/cells")
    centroids_frame(spark, centroids).coalesce(1).write.mode("errorifexists").parquet(
        f"{path}/centroids")
    stats = spark.read.schema(CELLS_SCHEMA).parquet(f"{path}/cells").toPandas()
    return CellIndex(path, key, vector, metadata, centroids, stats, schema=schema)


def open_index(spark: SparkSession, path: str) -> CellIndex:
    """The index that ``write_index`` saved under ``path``."""
    layout = json.loads(spark.read.text(f"{path}/layout").first().value)
    cents = collect_centroids(spark.read.parquet(f"{path}/centroids"))
    stats = spark.read.schema(CELLS_SCHEMA).parquet(f"{path}/cells").toPandas()
    return CellIndex(path, layout["key"], layout["vector"], tuple(layout["metadata"]), cents, stats,
                     schema=StructType.fromJson(layout["schema"]))


def choose_pivots(entries: DataFrame, vector: str, key: str, n: int | None = None) -> Centroids:
    """Reference points for an exact index when no centroids are given: about
    sqrt(N) entries picked by a hash of their key (any points keep search exact;
    better spread only prunes more)."""
    total = entries.count()
    if n is None:
        n = min(MAX_CELLS, max(1, math.ceil(math.sqrt(total))))
    rows = (entries.select(F.col(vector).cast("array<double>").alias("v"),
                           F.xxhash64(key).alias("h"))
            .orderBy("h").limit(n).collect())
    if not rows:
        raise ValueError("no entries to pick reference points from")
    vecs = np.array([r["v"] for r in rows], dtype=np.float64)
    return Centroids(np.arange(len(vecs), dtype=np.int32), vecs)


# --------------------------------------------------------------------------
# search kernel
# --------------------------------------------------------------------------

def _cost_matrix(metric: str, Q: np.ndarray, E: np.ndarray, qn: np.ndarray,
                 en: np.ndarray) -> np.ndarray:
    """Approximate costs (lower is better) via BLAS, for preselection only."""
    G = Q @ E.T
    if metric == "l2":
        return np.maximum(qn[:, None] ** 2 + en[None, :] ** 2 - 2.0 * G, 0.0)
    if metric == "cosine":
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1.0 - G / (qn[:, None] * en[None, :])
    return -G


def _slack(metric: str, qn: np.ndarray, en_max: float) -> np.ndarray | float:
    if metric == "l2":
        return _RELATIVE_SLACK * (qn * qn + en_max * en_max) + 1e-12
    if metric == "cosine":
        return 1e-9
    return _RELATIVE_SLACK * qn * en_max + 1e-12


def exact_cost(metric: str, q: np.ndarray, e: np.ndarray) -> float:
    """Correctly rounded score of one pair (order-independent, so equal vectors
    give equal scores): L2 distance, cosine distance, or minus the dot product."""
    if metric == "l2":
        return math.sqrt(math.fsum(((e - q) ** 2).tolist()))
    if metric == "cosine":
        d = math.fsum((e * q).tolist())
        return 1.0 - d / (math.sqrt(math.fsum((q * q).tolist())) * math.sqrt(math.fsum((e * e).tolist())))
    return -math.fsum((e * q).tolist())


def _rounded_sums(terms: np.ndarray) -> np.ndarray:
    """The sum of each row, as ``math.fsum`` gives it: what additions round off is summed too."""
    lost = np.zeros(len(terms))
    while terms.shape[1] > 1:
        if terms.shape[1] % 2:
            terms = np.c_[terms, np.zeros(len(terms))]
        a, b = np.hsplit(terms, 2)
        terms = a + b
        added = terms - a
        lost += ((a - (terms - added)) + (b - added)).sum(axis=1)
    return terms[:, 0] + lost


def exact_costs(metric: str, q: np.ndarray, E: np.ndarray) -> np.ndarray:
    """``exact_cost`` of ``q`` and each of many vectors, several times faster."""
    out = np.empty(len(E))
    step = max(1, (1 << 16) // max(1, E.shape[1]))  # fits a processor's cache
    for s in range(0, len(E), step):
        part = E[s:s + step]
        if metric == "l2":
            out[s:s + step] = np.sqrt(_rounded_sums((part - q) ** 2))
        elif metric == "cosine":
            out[s:s + step] = 1.0 - _rounded_sums(part * q) / (math.sqrt(math.fsum((q * q).tolist())) * np.sqrt(_rounded_sums(part * part)))
        else:
            out[s:s + step] = -_rounded_sums(part * q)
    return out


def _score_group(metric: str, mode: str, radius: float | None, payload: list[str],
                 out_cols: list[str]):
    def fn(qdf: pd.DataFrame, edf: pd.DataFrame) -> pd.DataFrame:
        # An empty result gets object columns, which Arrow converts to any declared type.
        nothing = pd.DataFrame({c: pd.Series([], dtype=object) for c in out_cols})
        if len(qdf) == 0 or len(edf) == 0:
            return nothing
        # Fixed-width unicode copy: vectorised prefix tests and code-point comparisons.
        ekeys = edf["__e"].astype(object).values
        ekeys_u = ekeys.astype(str) if isinstance(ekeys[0], str) else edf["__e"].to_numpy()
        by_key = np.argsort(ekeys_u, kind="stable")  # so that ties keep the order of keys
        edf, ekeys, ekeys_u = edf.iloc[by_key], ekeys[by_key], ekeys_u[by_key]
        E = _stack(edf["__ev"].values)
        en = np.sqrt(np.einsum("ij,ij->i", E, E))
        en_max = float(en.max())
        position = {k: i for i, k in enumerate(ekeys)}
        prefixes, selves, moments, ks, bounds = (
            qdf[c].to_numpy() if c in qdf.columns else None for c in ("__prefix", "__self", "__at", "__k", "__tau"))
        if moments is not None:
            starts, ends = edf["__from"].to_numpy(), edf["__until"].to_numpy()
        if mode == "range":
            bounds = np.full(len(qdf), radius)
        base_allowed = (en > 0) if metric == "cosine" else np.ones(len(E), dtype=bool)
        prefix_masks: dict[str, np.ndarray] = {}
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # queries, entries, costs
        firsts: dict[bytes, int] = {}
        first = np.full(len(E), -1)  # the first entry seen with the same vector
        step = max(1, MATRIX // len(E))
        for s in range(0, len(qdf), step):
            Q = _stack(qdf["__qv"].values[s:s + step])
            qn = np.sqrt(np.einsum("ij,ij->i", Q, Q))
            A = _cost_matrix(metric, Q, E, qn, en)
            slack = np.broadcast_to(_slack(metric, qn, en_max), len(Q))
            near, some = None, range(len(Q))
            if bounds is not None:  # most queries have no entry of this cell within their bound
                limit = bounds[s:s + step].astype(np.float64)
                near = A <= ((limit * limit if metric == "l2" else limit) + slack)[:, None]
                near &= base_allowed
                some = np.flatnonzero(near.any(axis=1))
            for j in some:
                i = s + j
                allowed = base_allowed if near is None else near[j]
                if prefixes is not None and isinstance(p := prefixes[i], str):
                    if p not in prefix_masks:
                        prefix_masks[p] = np.char.startswith(ekeys_u, p)
                    allowed = allowed & prefix_masks[p]
                if moments is not None:
                    allowed = allowed & (starts <= moments[i]) & (moments[i] < ends)
                if selves is not None and selves[i] is not None:
                    if mode == "range":
                        allowed = allowed & (ekeys_u > selves[i])
                    elif (at := position.get(selves[i])) is not None:
                        allowed = allowed.copy()
                        allowed[at] = False
                sel = np.flatnonzero(allowed)
                if mode == "topk":
                    kk = int(ks[i])
                    if kk <= 0:
                        continue
                    if kk < len(sel):
                        a = A[j, sel]
                        sel = sel[a <= np.partition(a, kk - 1)[kk - 1] + slack[j]]
                if len(sel) == 0:
                    continue
                for t in sel[first[sel] < 0].tolist():
                    first[t] = firsts.setdefault(E[t].tobytes(), t)
                distinct, which = np.unique(first[sel], return_inverse=True)  # copies of a vector are scored once
                if len(distinct) > FEW:
                    costs = exact_costs(metric, Q[j], E[distinct])[which]
                else:
                    costs = np.array([exact_cost(metric, Q[j], E[t]) for t in distinct])[which]
                best = np.argsort(costs, kind="stable")[:kk] if mode == "topk" else np.flatnonzero(costs <= radius)
                found.append((np.full(len(best), i), sel[best], costs[best]))
        if not found:
            return nothing
        queries, entries, costs = (np.concatenate(x) for x in zip(*found))
        if not len(queries):
            return nothing
        columns = {"__q": qdf["__q"].iloc[queries], "__e": edf["__e"].iloc[entries], "__cost": pd.Series(costs),
                   **{c: edf[c].iloc[entries] for c in payload}}
        return pd.DataFrame({c: columns[c].reset_index(drop=True) for c in out_cols})
    return fn


def _salts(spark: SparkSession, entry_counts: dict[int, int], probe_counts: dict[int, int],
           entry_block: int, query_block: int) -> DataFrame:
    rows = []
    for cell, n in entry_counts.items():
        p = probe_counts.get(cell, 0)
        if p == 0 or n == 0:
            continue
        rows.append((int(cell), int(math.ceil(n / entry_block)), int(math.ceil(p / query_block))))
    # A pandas frame goes to the JVM as Arrow, without starting a Python worker.
    pdf = pd.DataFrame(rows, columns=["cell", "esalts", "qsalts"]).astype("int32")
    return small_frame(spark, pdf, "cell int, esalts int, qsalts int")


def score_probes(probes: DataFrame, entries: DataFrame, payload: list[str], metric: str,
                 mode: str = "topk", radius: float | None = None,
                 entry_block: int | None = None, query_block: int | None = None,
                 entry_counts: dict[int, int] | None = None) -> DataFrame:
    """Score every probe row (query, cell) against the entries of its cell.

    ``probes``: ``__q, __qv, cell`` and ``__k`` (top-k mode), optionally
    ``__self`` (exclude that entry key), ``__prefix`` (entry keys must start
    with it) and ``__tau`` (no entry that costs more is wanted).  ``entries``: ``__e, __ev, cell`` plus ``payload``.  Returns
    ``__q, __e, __cost`` plus ``payload``: per group, each query's best ``__k``
    rows (top-k) or every row within ``radius`` (range).  ``entry_counts``
    (entries per cell, from the index's cell stats) saves counting them."""
    spark = probes.sparkSession
    entry_block = entry_block or ENTRY_BLOCK
    query_block = query_block or QUERY_BLOCK
    probe_counts = {r["cell"]: r["n"] for r in
                    probes.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not probe_counts:
        return _empty_result(spark, probes, entries, payload)
    probed = sorted(probe_counts)
    ent = entries.where(F.col("cell").isin(probed))
    if entry_counts is None:
        entry_counts = {r["cell"]: r["n"] for r in
                        ent.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    else:
        entry_counts = {c: n for c, n in entry_counts.items() if c in probe_counts}
    salts = F.broadcast(_salts(spark, entry_counts, probe_counts, entry_block, query_block))
    ent_s = (ent.join(salts, "cell")
             .withColumn("__es", F.pmod(F.xxhash64(F.col("__e")), F.col("esalts")).cast("int"))
             .withColumn("__qs", F.explode(F.sequence(F.lit(0), F.col("qsalts") - 1)))
             .drop("esalts", "qsalts"))
    pr_s = (probes.join(salts, "cell")
            .withColumn("__qs", F.pmod(F.xxhash64(F.col("__q")), F.col("qsalts")).cast("int"))
            .withColumn("__es", F.explode(F.sequence(F.lit(0), F.col("esalts") - 1)))
            .drop("esalts", "qsalts"))
    out_schema = StructType([
        StructField("__q", probes.schema["__q"].dataType),
        StructField("__e", entries.schema["__e"].dataType),
        StructField("__cost", DoubleType()),
        *[StructField(c, entries.schema[c].dataType) for c in payload],
    ])
    fn = _score_group(metric, mode, radius, payload, [f.name for f in out_schema.fields])
    keys = ["cell", "__es", "__qs"]
    return (pr_s.groupBy(*keys).cogroup(ent_s.groupBy(*keys))
            .applyInPandas(fn, out_schema))


def _empty_result(spark, probes, entries, payload):
    schema = StructType([
        StructField("__q", probes.schema["__q"].dataType),
        StructField("__e", entries.schema["__e"].dataType),
        StructField("__cost", DoubleType()),
        *[StructField(c, entries.schema[c].dataType) for c in payload],
    ])
    return spark.createDataFrame([], schema)


def _plan_udf(spark, centroids: Centroids, stats: pd.DataFrame, metric: str):
    """Per-query cell planner for exact search.

    Without ``tau``: the nearest non-empty cells until they hold at least ``need``
    entries.  With it: all non-empty cells whose lower bound on the cost does not
    exceed ``tau``."""
    st = stats.set_index("cell")
    pos = {int(c): i for i, c in enumerate(centroids.cells)}
    ne_cells = np.array([int(c) for c in st.index if int(st.loc[c, "entries"]) > 0], dtype=np.int32)
    idx = np.array([pos[int(c)] for c in ne_cells], dtype=np.int64)
    C = centroids.vectors[idx]
    U = centroids.unit[idx]
    counts = np.array([int(st.loc[c, "entries"]) for c in ne_cells], dtype=np.int64)
    radius = np.array([float(st.loc[c, "radius"]) for c in ne_cells])
    uradius = np.array([float(st.loc[c, "unit_radius"]) for c in ne_cells])
    bc = spark.sparkContext.broadcast((ne_cells, C, U, counts, radius, uradius))

    def distances(V: np.ndarray, centres: np.ndarray) -> np.ndarray:
        D, off = _near_sq_dist(V, centres)
        return np.sqrt(np.maximum(D - off[:, None], 0.0))  # never more than the true ones

    def plan(vecs: pd.Series, need: pd.Series, tau: pd.Series) -> pd.Series:
        cells, C, U, counts, radius, uradius = bc.value
        out: list[list[int]] = []
        if len(vecs) == 0 or len(cells) == 0:
            return pd.Series([[] for _ in range(len(vecs))], dtype=object)
        step = max(1, MATRIX // len(cells))
        for s in range(0, len(vecs), step):
            V = _stack(vecs.values[s:s + step])
            if metric == "cosine":
                norms = np.linalg.norm(V, axis=1, keepdims=True)
                order_key = distances(np.divide(V, norms, out=np.zeros_like(V), where=norms > 0), U)
                lb = np.maximum(order_key - uradius[None, :], 0.0) ** 2 / 2.0
            elif metric == "dot":
                order_key = lb = -(V @ C.T + np.linalg.norm(V, axis=1)[:, None] * radius[None, :])
            else:
                order_key = distances(V, C)
                lb = np.maximum(order_key - radius[None, :], 0.0)
            for i in range(len(V)):
                t = tau.iloc[s + i]
                if t is None or math.isnan(t):
                    order = np.lexsort((cells, order_key[i]))
                    held = np.cumsum(counts[order])
                    n1 = int(np.searchsorted(held, int(need.iloc[s + i]), side="left")) + 1
                    out.append(cells[order[:n1]].tolist())
                else:
                    out.append(cells[lb[i] <= float(t) + abs(float(t)) * 1e-9 + 1e-12].tolist())
        return pd.Series(out)

    return F.pandas_udf(plan, ArrayType(IntegerType()))


def search(index: CellIndex, queries: DataFrame, *, query_key: str, query_vector: str,
           k: int | str, metric: str = "l2", exact: bool = True, n_probe: int | str = 8,
           exclude_self: str | None = None, prefix: str | None = None,
           payload: tuple[str, ...] = ("cell",), entries: DataFrame | None = None,
           result_key: str | None = None, min_candidates: int | None = None,
           moment: str | None = None, valid: tuple[str, str] = ("valid_from", "valid_until")) -> DataFrame:
    """Top-k entries per query.

    Returns ``query_key, rank, <result_key or index key>, cost`` plus
    ``payload``.  ``k`` and ``n_probe`` may be column names (per-query
    values).  ``exclude_self`` names a query column holding an entry key to
    skip; ``prefix`` names a query column the entry key must start with (null
    means any).  ``cost`` is the L2 distance, the cosine distance, or minus the
    dot product.

    ``moment`` names a query column, and ``valid`` two entry columns, of times: a query
    meets only the entries valid at its moment, from the first time until before the
    second.

    Approximate search (``exact=False``) probes the ``n_probe`` nearest cells,
    or, with ``min_candidates``, the nearest cells until they hold that many
    entries."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    spark = queries.sparkSession
    out_key = result_key or index.key
    ent = (entries if entries is not None else index.entries(spark)).select(
        F.col(index.key).alias("__e"), F.col(index.vector).alias("__ev"), "cell",
        *[c for c in payload if c != "cell"],
        *([F.unix_micros(valid[0]).alias("__from"), F.unix_micros(valid[1]).alias("__until")] if moment else []))
    pay = list(dict.fromkeys(["cell", *payload]))
    counts = None if entries is not None else index.cell_counts()
    kcol = F.col(k) if isinstance(k, str) else F.lit(int(k))
    use_np = not exact and min_candidates is None
    q = queries.select(
        F.col(query_key).alias("__q"), F.col(query_vector).alias("__qv"),
        kcol.cast("int").alias("__k"),
        *([F.col(exclude_self).alias("__self")] if exclude_self else []),
        *([F.col(prefix).alias("__prefix")] if prefix else []),
        *([F.unix_micros(moment).alias("__at")] if moment else []),
        *([(F.col(n_probe) if isinstance(n_probe, str) else F.lit(int(n_probe))).alias("__np")]
          if use_np else []),
    ).where(F.col("__k") > 0)
    qcols = [c for c in q.columns if c != "__np"]
    others = [c for c in pay if c != "__e"]
    if use_np:
        q = q.transform(cut_lineage)
        routed = nearest_cells(q, "__qv", index.centroids, "__np", "__cells")
        probes = routed.select(*qcols, F.explode("__cells").alias("cell"))
        scored = score_probes(probes, ent, others, metric, entry_counts=counts)
        return _finish(_rank(scored, q), out_key, query_key, pay)
    plan = _plan_udf(spark, index.centroids, index.stats, metric)
    extra = 1 if exclude_self else 0
    need = F.col("__k") + F.lit(extra)
    if min_candidates is not None:
        need = F.greatest(need, F.lit(int(min_candidates)))
    # Stored, as the second round leaves out just these cells.
    q = q.withColumn("__first", plan(F.col("__qv"), need, F.lit(None).cast("double"))).transform(cut_lineage)
    probes1 = q.select(*qcols, F.explode("__first").alias("cell"))
    scored1 = score_probes(probes1, ent, others, metric, entry_counts=counts)
    if not exact:
        return _finish(_rank(scored1, q), out_key, query_key, pay)
    best1 = _rank(scored1, q).transform(cut_lineage)
    tau = (best1.groupBy("__q", "__k").agg(F.count(F.lit(1)).alias("__n"),
                                           F.max("__cost").alias("__tau"))
           .select("__q", F.when(F.col("__n") >= F.col("__k"), F.col("__tau")).alias("__tau")))
    q2 = q.join(tau, "__q", "left").withColumn(
        "__tau", F.coalesce(F.col("__tau"), F.lit(float("inf"))))
    r2 = q2.withColumn("__cells", F.array_except(plan(F.col("__qv"), need, F.col("__tau")), "__first"))
    probes2 = r2.select(*qcols, "__tau", F.explode("__cells").alias("cell"))
    scored2 = score_probes(probes2, ent, others, metric, entry_counts=counts)
    merged = best1.drop("__rank", "__k").unionByName(scored2)
    return _finish(_rank(merged, q), out_key, query_key, pay)


def _rank(scored: DataFrame, q: DataFrame) -> DataFrame:
    with_k = scored.join(q.select("__q", "__k"), "__q")
    w = Window.partitionBy("__q").orderBy(F.col("__cost").asc(), F.col("__e").asc())
    return (with_k.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") <= F.col("__k")))


def _finish(ranked: DataFrame, key: str, query_key: str, payload: list[str]) -> DataFrame:
    return ranked.select(F.col("__q").alias(query_key), F.col("__rank").cast("int").alias("rank"),
                         F.col("__e").alias(key), F.col("__cost").alias("cost"), *payload)


def range_pairs(index: CellIndex, radius: float, exact: bool = True, n_probe: int = 2,
                key_a: str = "file_path_a", key_b: str = "file_path_b") -> DataFrame:
    """Unordered pairs of different entries within L2 ``radius``, each once with
    the smaller key first.  Exact: every entry probes each cell whose lower
    bound (centroid distance minus cell radius) is within ``radius``.
    Approximate: the ``n_probe`` nearest cells only."""
    spark = SparkSession.getActiveSession()
    ent = index.entries(spark).select(F.col(index.key).alias("__e"),
                                      F.col(index.vector).alias("__ev"), "cell")
    q = ent.select(F.col("__e").alias("__q"), F.col("__ev").alias("__qv"),
                   F.col("__e").alias("__self")).transform(cut_lineage)
    if exact:
        plan = _plan_udf(spark, index.centroids, index.stats, "l2")
        probes = q.withColumn("__cells", plan(F.col("__qv"), F.lit(0), F.lit(float(radius)))).select(
            *q.columns, F.explode("__cells").alias("cell"))
    else:
        routed = nearest_cells(q, "__qv", index.centroids, n_probe, "__cells")
        probes = routed.select(*q.columns, F.explode("__cells").alias("cell"))
    scored = score_probes(probes, ent, [], "l2", mode="range", radius=radius,
                          entry_counts=index.cell_counts())
    return scored.select(F.col("__q").alias(key_a), F.col("__e").alias(key_b),
                         F.col("__cost").alias("distance"))


def new_index_path(base: str) -> str:
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


__all__ = [
    "CellIndex", "Centroids", "assign_cells", "choose_pivots", "collect_centroids",
    "exact_cost", "nearest_cells", "open_index", "range_pairs", "score_probes", "search",
    "write_index",
]
