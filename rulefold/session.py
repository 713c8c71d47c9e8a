"""Session helpers: shared work folders, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side may be broadcast to every task when it holds at most this many rows and its
# rows, written as JSON, take at most this many bytes (in memory about two to three
# times that).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage (HDFS, an object store,
    a network file system) so that every executor and a restarted job see the same
    files. Only a local session without the setting gets a fresh temporary folder,
    set as the context's checkpoint folder (the setting itself cannot change once
    the context runs).
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rulefold-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder.

    The result survives executor loss, unlike a local checkpoint or a cache.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_columns(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet to a new folder under the shared root.

    Like :func:`reliable_checkpoint`, but columns that repeat their values take a small
    part of the space, and each later step reads only the columns that it needs.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast only after measuring the side: rows and bytes within the bounds.

    One job counts at most ``max_rows + 1`` rows and sums the length of each row as
    JSON. Beyond either bound the plain frame is returned, so the join falls back to
    a shuffle join (and adaptive execution may still pick a broadcast at run time).
    Call this on sides that are cheap to measure: dimension tables, or small tables
    that were checkpointed first.
    """
    row = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in small.columns])))
    n, size = small.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(row), F.lit(0))).first()
    return F.broadcast(small) if n <= max_rows and size <= max_bytes else small


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over every task slot when it arrives as fewer partitions than slots.

    Use before CPU-heavy per-row work such as tokenizing long texts. A scan of a
    small table (one Parquet row group, one file) yields one busy task however many
    cores there are. A large input already has far more partitions than slots and
    passes through untouched, so the shuffle only ever moves an input smaller than
    one split per slot.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
