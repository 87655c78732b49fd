"""An embedding table that records its own changes.

A table is a folder of numbered commits.  Rows are dealt to parts by a hash of their
key, and a commit writes anew only the parts that hold a changed key; its list of parts
names the commit whose files each other part is read from.  With the rows, each commit
keeps its change rows (insert, update_preimage, update_postimage, delete), so an index
is brought up to date from the commits it has not taken yet.  The list of parts is
written last and makes the commit visible, so readers never see half of one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.models.base import ImageModel
from imagelake.operators.index_sync import latest_version, new_version_path, path_exists, sync_index, version_folders
from imagelake.operators.inference import embed_images
from imagelake.operators.vector_index import CellIndex
from imagelake.session import cut_lineage

KEY = "file_path"
COLUMNS = [KEY, "clip_embeddings", "id"]
SCHEMA = f"{KEY} string, clip_embeddings array<float>, id long"
CHANGE_SCHEMA = SCHEMA + ", _change_type string"
FEED_SCHEMA = CHANGE_SCHEMA + ", _commit_version long, _commit_timestamp timestamp"
PARTS_SCHEMA = "part int, home string"
LIST = "parts"  # a commit's last folder
# Keys to change are sent to all tasks up to this many.
BROADCAST_KEYS = 100_000


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcasting if they are few."""
    return F.broadcast(keys) if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else keys


@dataclass
class EmbeddingTable:
    spark: SparkSession
    root: str
    n_parts: int

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(self.n_parts)).cast("int").alias("part")

    @property
    def version(self) -> int:
        return max(version_folders(self.spark, self.root, LIST))

    def _homes(self) -> dict[int, str]:
        """The folder that holds each part, for parts with rows."""
        last = version_folders(self.spark, self.root, LIST)[self.version]
        return {r.part: r.home for r in self.spark.read.schema(PARTS_SCHEMA).parquet(f"{last}/{LIST}").collect() if r.home}

    def _read(self, homes: dict[int, str]) -> DataFrame:
        if not homes:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[f"{home}/rows/part={part}" for part, home in sorted(homes.items())])

    def rows(self) -> DataFrame:
        """The rows of the last commit."""
        return self._read(self._homes())

    def changes(self, after: int = 0) -> DataFrame:
        """Change rows of the commits later than ``after``."""
        folders = [f"{path}/changes" for version, path in version_folders(self.spark, self.root, LIST).items() if version > after]
        return self.spark.read.schema(FEED_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], FEED_SCHEMA)

    def commit(self, rows: DataFrame, deleted: DataFrame | None = None) -> int | None:
        """Put ``rows`` (a key may have several) in place of all rows of their keys, and
        remove the keys in ``deleted``.  Returns the new version, None if there was
        nothing to do."""
        rows = rows.select(*COLUMNS).transform(cut_lineage)
        keys = rows.select(KEY, F.lit(True).alias("stays"))
        if deleted is not None:
            keys = keys.unionByName(deleted.select(KEY, F.lit(False).alias("stays")))
        keys = keys.groupBy(KEY).agg(F.max("stays").alias("stays")).transform(cut_lineage)
        touched = {r.part for r in keys.select(self._part()).distinct().collect()}
        if not touched:
            return None
        homes = self._homes()
        before, few = self._read({p: h for p, h in homes.items() if p in touched}), _small(keys)
        removed = before.join(few, KEY).transform(cut_lineage)
        version = self.version + 1
        self._write(version, before.join(few, KEY, "left_anti").unionByName(rows),
                    removed.select(*COLUMNS, F.when(F.col("stays"), "update_preimage").otherwise("delete").alias("_change_type"))
                    .unionByName(rows.join(removed.select(KEY).distinct().withColumn("known", F.lit(True)), KEY, "left")
                                 .select(*COLUMNS, F.when(F.col("known"), "update_postimage").otherwise("insert").alias("_change_type"))),
                    {p: h for p, h in homes.items() if p not in touched})
        return version

    def _write(self, version: int, rows: DataFrame, changes: DataFrame, carried: dict[int, str]) -> None:
        path = new_version_path(self.spark, self.root, version)
        (changes.select("*", F.lit(version).cast("long").alias("_commit_version"), F.current_timestamp().alias("_commit_timestamp"))
         .write.parquet(f"{path}/changes"))
        rows.select(*COLUMNS, self._part()).repartition("part").write.partitionBy("part").parquet(f"{path}/rows")
        written = self.spark.read.schema("part int").parquet(f"{path}/rows").distinct()
        homes = carried | {r.part: path for r in written.collect()}
        self.spark.createDataFrame([(p, homes.get(p)) for p in range(self.n_parts)], PARTS_SCHEMA).coalesce(1).write.parquet(f"{path}/{LIST}")


def open_table(spark: SparkSession, root: str) -> EmbeddingTable | None:
    """The table under ``root``, None if there is none yet."""
    commits = version_folders(spark, root, LIST)
    if not commits:
        return None
    return EmbeddingTable(spark, root, spark.read.schema(PARTS_SCHEMA).parquet(f"{commits[max(commits)]}/{LIST}").count())


def create_table(rows: DataFrame, root: str, n_parts: int = 64, version: int = 1) -> EmbeddingTable:
    """A new table with ``rows`` as its first commit, which has no change rows: an index
    starts from the table itself.  Its number is ``version``: the last one of the feed that
    made ``rows``, if there is one, which later commits then continue.  The more parts, the
    less a small commit writes anew."""
    table = EmbeddingTable(rows.sparkSession, root, n_parts)
    if open_table(table.spark, root):
        raise FileExistsError(f"a table already exists under {root}")
    table._write(version, rows.select(*COLUMNS), table.spark.createDataFrame([], CHANGE_SCHEMA), {})
    return table


def with_free_ids(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` each that is neither in ``taken(id)`` nor given twice: a hash
    of the key, drawn again for the few rows whose number is not free."""
    rows = rows.drop("id").withColumn("draw", F.lit(0)).transform(cut_lineage)
    while True:
        drawn = rows.withColumn("id", F.xxhash64(KEY, "draw"))
        numbers = drawn.select("id")
        clashes = (taken.select("id").join(numbers, "id", "left_semi").distinct()
                   .unionByName(numbers.groupBy("id").count().where("count > 1").select("id")).distinct().transform(cut_lineage))
        if clashes.isEmpty():
            return drawn.drop("draw")
        rows = (drawn.join(clashes.withColumn("clash", F.lit(1)), "id", "left")
                .select(*[c for c in rows.columns if c != "draw"], (F.col("draw") + F.coalesce("clash", F.lit(0))).alias("draw"))
                .transform(cut_lineage))


def refresh_from_scan(table: EmbeddingTable, scan: DataFrame, model: ImageModel) -> int | None:
    """Bring a table in line with a folder scan ``(file_path, content)``: rows of vanished
    files go, new files are embedded and get new ids, all else stays as it is."""
    known, keys = table.rows().select(KEY).distinct(), scan.select(KEY).distinct()
    missing = keys.join(known, KEY, "left_anti").transform(cut_lineage)
    # The keys to embed come from narrow columns; only their files' bytes are read.
    fresh = embed_images(scan.join(_small(missing), KEY, "left_semi"), model).select(KEY, "clip_embeddings").dropDuplicates([KEY])
    return table.commit(with_free_ids(fresh, table.rows()), known.join(keys, KEY, "left_anti"))


def reembed(table: EmbeddingTable, scan: DataFrame, stale: DataFrame, model: ImageModel) -> DataFrame:
    """Embed the files named in ``stale(file_path, id)`` again and commit their vectors under
    the given ids, null where a file can't be decoded.  Only these files are read.  Returns
    the new rows."""
    stale = stale.select(KEY, "id").transform(cut_lineage)
    fresh = (embed_images(scan.join(_small(stale.select(KEY)), KEY, "left_semi"), model).select(KEY, "clip_embeddings")
             .dropDuplicates([KEY]).join(stale, KEY).select(*COLUMNS).transform(cut_lineage))
    table.commit(fresh)
    return fresh


def sync_from_table(spark: SparkSession, index_root: str, table: EmbeddingTable) -> CellIndex | None:
    """Apply the commits that an index has not taken yet.  The number of the last one is
    kept with the index version.  None if there is none."""
    taken = min(version_folders(spark, table.root, LIST))
    for folder in reversed(version_folders(spark, index_root).values()):
        if path_exists(spark, f"{folder}/sources/_SUCCESS"):
            taken = spark.read.schema("file string").parquet(f"{folder}/sources").agg(F.max(F.col("file").cast("long"))).first()[0]
            break
    last = table.version
    if last <= taken or latest_version(spark, index_root) is None:
        return None
    return sync_index(spark, index_root, table.changes(taken), sources=spark.createDataFrame([(str(last),)], "file string"))
