"""Session settings and the shared work folder.

Jobs that write intermediate tables (index versions, quarantine tables, stream
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  On a cluster that setting is required.  Only a
local session (``local[...]`` master, one machine) with no folder set gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "imagelake",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings these jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC because every stored time is UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when none is set.
    ``spark.checkpoint.dir`` is fixed once the context starts, so the default
    goes to the context."""
    current = checkpoint_dir(spark, required=False)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default)
    return spark.sparkContext.getCheckpointDir() or default


def checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; these jobs write intermediate tables "
                "to the shared checkpoint folder, so set it on the session")
        # Every task of a local session runs on this machine, so a folder of
        # its own is shared by all of them.
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="imagelake-"))
    if value and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written
    files: it is computed once however often it is read, and a lost executor
    recomputes from those files rather than the whole lineage.  Use as
    ``df.transform(cut_lineage)``."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_frame(spark: SparkSession, pdf: pd.DataFrame, schema: str) -> DataFrame:
    """A DataFrame from a small pandas frame built on the driver (centroids,
    per-cell figures, one-row reports).  It goes to the JVM as one Arrow table,
    with no Python worker, whatever the session's Arrow setting."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False), schema)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, run-unique path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "imagelake", *parts, uuid.uuid4().hex[:12]])
