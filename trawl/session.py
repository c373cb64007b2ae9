"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows with whole texts or pages that are sent to a Python worker at once.
BATCH_ROWS = 1000

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML bodies can be large; keep Arrow batches to a bounded size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trawl",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session in local mode with no checkpoint folder gets a fresh one on the
    local disk, which is the only disk there is; on a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="trawl-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state or cut lineage "
            "need a shared folder that every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "trawl", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint, computing it once.

    The rows are persisted while the checkpoint is written (a checkpoint of
    an unpersisted plan computes it twice), then the cache is released; the
    returned DataFrame reads the checkpoint files in the cluster's
    checkpoint folder, so losing an executor does not recompute the inputs.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, in a session that sends at most ``BATCH_ROWS`` rows at once to Python.

    Rows here hold whole texts or pages, and both Spark and the Python workers keep a batch in memory.
    The session's setting stays lowered, as the rows are only sent when a result is asked for.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return texts
