"""Keep-the-latest and upsert into a versioned table folder.

The latest row per key is one aggregate, ``max(struct(order..., payload...))``,
which Spark computes partially in every task before the shuffle. A key with a
third of all rows therefore sends one partial row per task, not its rows.
NULL keys group together, as one key value.

Daily reports repeat the names of their region every day, and nearly every key has just one
row, so partial aggregation alone leaves the shuffle as large as the table. Such rows are
aggregated by week, with a place for each day: a task sends the names once a week.

A table folder holds its rows in buckets of keys, ``rows/v=<n>/__bucket=<k>``, and one small
folder ``v=<n>`` for each merge, which says which merge wrote each bucket last. A merge
rewrites only the buckets that its rows fall into.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from rulefold.session import reliable_checkpoint
from rulefold.sources import fs

BUCKET = "__bucket"
#: Buckets of a new table. Give large tables more, so that a bucket stays a few gigabytes.
BUCKETS = 32
DAY_MICROS = 86_400_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], day: str | None = None) -> DataFrame:
    """One row per key value: the row with the greatest ``order`` tuple. Columns keep their order.

    Rows equal in key and order must be equal (exact repeats), or the survivor among
    them is the greatest by the remaining columns.

    ``day`` may name a key that is a timestamp or a day number. The result is the same, but a
    task shuffles the rows that differ only in the day as one row a week. This pays where a
    task reads several days; where it reads one, the places of the others take some memory.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if day:
        return _latest_by_week(df, [c for c in keys if c != day], day, [*order, *rest]).select(df.columns)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__m"))
    fields = {c: F.col(f"__m.o{i}") for i, c in enumerate(order)} | {c: F.col(f"__m.{c}") for c in rest}
    return agg.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in df.columns])


def _latest_by_week(df: DataFrame, series: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """The greatest ``values`` per series and ``day``, aggregated as one row a week with a place for each day."""
    timed = isinstance(df.schema[day].dataType, TimestampType)
    number, length = (F.unix_micros(day), DAY_MICROS) if timed else (F.col(day), 1)
    weekday = F.coalesce(F.weekday(day) if timed else F.pmod(day, F.lit(7)), F.lit(0))
    # A week starts at the time of day of its rows, so two times on one day stay two keys.
    start = number - weekday * F.lit(length)
    placed = df.select(*series, *values, start.alias("__start"), weekday.alias("__weekday"))
    latest = [F.max(F.when(F.col("__weekday") == i, F.struct(*values))) for i in range(7)]
    weeks = placed.groupBy(*series, "__start").agg(F.array(*latest).alias("__week"))
    days = weeks.select(*series, "__start", F.posexplode("__week").alias("__weekday", "__row")).where("__row IS NOT NULL")
    number = F.col("__start") + F.col("__weekday") * F.lit(length)
    return days.select(*series, (F.timestamp_micros(number) if timed else number).alias(day), "__row.*")


@dataclass(frozen=True)
class Version:
    """One committed state of a table folder; ``written_by`` names, for each bucket, the merge that wrote it."""

    target: str
    number: int
    schema: StructType
    written_by: tuple[int | None, ...]

    @property
    def path(self) -> str:
        return f"{self.target}/v={self.number:010d}"

    def folders(self, buckets: set[int] | None = None) -> dict[str, int]:
        """The folders that hold the rows (of some buckets), each with the merge that wrote it."""
        return {
            f"{self.target}/rows/v={n:010d}/{BUCKET}={k}": n
            for k, n in enumerate(self.written_by) if n is not None and (buckets is None or k in buckets)
        }

    def read(self, spark: SparkSession, buckets: set[int] | None = None) -> DataFrame:
        folders = list(self.folders(buckets))
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return [int(name[2:]) for name in fs.list_names(spark, folder) if name.startswith("v=")]


def current_version(spark: SparkSession, target: str) -> Version | None:
    """The newest committed version of a table folder, or None if it has none."""
    for n in sorted(_numbers(spark, target), reverse=True):
        path = f"{target}/v={n:010d}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            row = spark.read.parquet(path).first()
            return Version(target, n, StructType.fromJson(json.loads(row["schema"])), tuple(row["written_by"]))
    return None


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of the newest committed version of a table folder, or None if it has none."""
    version = current_version(spark, target)
    return version.read(spark) if version else None


def upsert_latest(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = BUCKETS,
    bucket_by: Sequence[str] | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table at ``target``: newer rows replace older ones per key.

    Only buckets with keys of the batch are read and written anew. The merge counts once its
    version folder has a ``_SUCCESS`` marker, so a failed one leaves the previous version in
    place. Merging the same batch again, or batches in another order, yields the same
    table. ``buckets`` holds for a new table; an existing one keeps its number.

    ``derive`` fills columns that depend on several keys, such as the end of a version. It
    sees all rows of each bucket it is given and must keep the columns and their types;
    ``bucket_by`` names the keys whose rows it needs together (all keys by default).
    """
    current = current_version(spark, target)
    if current:
        batch = batch.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in current.schema])
    written_by = list(current.written_by) if current else [None] * buckets
    bucket = F.pmod(F.xxhash64(*(bucket_by or keys)), F.lit(len(written_by))).cast("int")
    fresh = reliable_checkpoint(latest_per_key(batch, keys, order))
    touched = {row[0] for row in fresh.select(bucket).distinct().collect()}

    # An interrupted merge leaves folders without a marker; its number is not used again.
    n = 1 + max(_numbers(spark, target) + _numbers(spark, f"{target}/rows"), default=0)
    if touched:
        rows = latest_per_key(current.read(spark, touched).unionByName(fresh), keys, order) if current else fresh
        rows = derive(rows) if derive else rows
        rows = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        rows.write.mode("error").partitionBy(BUCKET).parquet(f"{target}/rows/v={n:010d}")
    version = Version(target, n, current.schema if current else fresh.schema, tuple(n if k in touched else old for k, old in enumerate(written_by)))
    commit = spark.createDataFrame([(version.schema.json(), list(version.written_by))], "schema string, written_by array<long>")
    commit.coalesce(1).write.mode("error").parquet(version.path)
    return version.read(spark)
