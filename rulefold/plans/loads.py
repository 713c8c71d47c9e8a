"""Jobs over the daily trailer load summary: remainder buckets with ranks, fill rates, partition reads and daily deliveries."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.operators.analytics import dense_rank_within
from rulefold.session import work_dir
from rulefold.sources import fs
from rulefold.sources.tables import TRAILER_LOADS, read_table, schema


def _loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trailer_loads", TRAILER_LOADS)


def modulo_bucket(num: str, n: int) -> F.Column:
    """Remainder keeping the dividend's sign (``%``, not ``pmod``)."""
    return F.col(num) % F.lit(n)


def rank_in_bucket(df: DataFrame, num: str = "num", buckets: int = 3) -> DataFrame:
    """Add ``mod`` (remainder) and ``windowed``, the dense rank of ``num`` within its bucket.

    With three buckets each holds about a third of all rows, so the rank is computed
    over distinct (bucket, value) keys rather than by a window over the rows.
    """
    with_mod = df.withColumn("mod", modulo_bucket(num, buckets))
    return dense_rank_within(with_mod, ["mod"], num, "windowed")


def load_rank_in_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Bucket loads by planned cases modulo 3 and rank planned cases within each bucket."""
    loads = _loads(spark, root).select("load_id", F.col("planned_cases").alias("num"))
    return rank_in_bucket(loads).select("load_id", "num", "mod", "windowed")


LOAD_RANK_IN_BUCKET_SQL = """
SELECT load_id, planned_cases AS num, (planned_cases % 3)::INTEGER AS mod,
       dense_rank() OVER (PARTITION BY planned_cases % 3 ORDER BY planned_cases)::INTEGER AS windowed
FROM trailer_loads
"""


def trailer_fill_by_dc(spark: SparkSession, root: str) -> DataFrame:
    """Loads, planned and actual cases, and fill rate per distribution centre and day."""
    loads = _loads(spark, root)
    actual_known = F.col("actual_cases").isNotNull()
    agg = loads.groupBy("dc_id", "calendar_date").agg(
        F.count("*").alias("n_loads"),
        F.sum(F.col("planned_cases").cast("long")).alias("planned"),
        F.sum(F.col("actual_cases").cast("long")).alias("actual"),
        F.sum(F.when(actual_known, F.col("planned_cases").cast("long"))).alias("__planned_known"),
    )
    return agg.select(
        "dc_id", "calendar_date", "n_loads", "planned", "actual",
        (F.col("actual") / F.col("__planned_known")).alias("fill_rate"),
    )


TRAILER_FILL_BY_DC_SQL = """
SELECT dc_id, calendar_date, count(*) AS n_loads, sum(planned_cases)::BIGINT AS planned,
       sum(actual_cases)::BIGINT AS actual,
       sum(actual_cases)::DOUBLE / sum(CASE WHEN actual_cases IS NOT NULL THEN planned_cases END) AS fill_rate
FROM trailer_loads GROUP BY 1, 2
"""

def trailer_fill_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Loads, planned and actual cases, and fill rate per carrier.

    Carrier names arrive with case and trailing-space variants, so they are compared
    after trimming spaces and lower-casing; ``carrier`` is that normalised name, and
    loads without a carrier form their own group (NULL). The fill rate is computed as
    in :func:`trailer_fill_by_dc`, over loads with a known actual count.
    """
    loads = _loads(spark, root).withColumn("carrier", F.lower(F.trim("carrier")))
    actual_known = F.col("actual_cases").isNotNull()
    agg = loads.groupBy("carrier").agg(
        F.count("*").alias("n_loads"),
        F.sum(F.col("planned_cases").cast("long")).alias("planned"),
        F.sum(F.col("actual_cases").cast("long")).alias("actual"),
        F.sum(F.when(actual_known, F.col("planned_cases").cast("long"))).alias("__planned_known"),
    )
    return agg.select(
        "carrier", "n_loads", "planned", "actual", (F.col("actual") / F.col("__planned_known")).alias("fill_rate")
    )


TRAILER_FILL_BY_CARRIER_SQL = """
SELECT lower(trim(carrier)) AS carrier, count(*) AS n_loads, sum(planned_cases)::BIGINT AS planned,
       sum(actual_cases)::BIGINT AS actual,
       sum(actual_cases)::DOUBLE / sum(CASE WHEN actual_cases IS NOT NULL THEN planned_cases END) AS fill_rate
FROM trailer_loads GROUP BY 1
"""

# The business day read when no day is given.
DEFAULT_PARTITION_DATE = date(2021, 5, 14)


def count_partition(spark: SparkSession, table_root: str, day: date = DEFAULT_PARTITION_DATE) -> DataFrame:
    """Count the rows of one ``calendar_date`` partition of a date-partitioned table.

    The filter is on the partition column, so only that folder is listed and read;
    the partition column stays in the result.
    """
    part = spark.read.parquet(table_root).where(F.col("calendar_date") == F.lit(day))
    return part.groupBy("calendar_date").agg(F.count("*").alias("n_rows"))


def write_partitioned_by_date(loads: DataFrame, table_root: str) -> None:
    """Store loads as a Parquet table with one folder per calendar_date.

    No shuffle: each task sorts its rows by date and writes one file per date it
    holds, so a busy day is written by many tasks in parallel.
    """
    loads.sortWithinPartitions("calendar_date").write.mode("error").partitionBy("calendar_date").parquet(table_root)


# ---------------------------------------------------------------- daily deliveries

DAY_MICROS = 86_400_000_000


def _utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def read_delivered_loads(spark: SparkSession, table: str) -> DataFrame:
    """The table that :func:`deliver_loads` fills: loads with their ``calendar_date`` and ``delivered_on``."""
    stored = StructType([*TRAILER_LOADS, *schema("delivered_on DATE")])
    return spark.read.schema(stored).parquet(table) if fs.exists(spark, table) else spark.createDataFrame([], stored)


def deliver_loads(spark: SparkSession, table: str, batch: DataFrame, day: date) -> None:
    """Add the batch delivered on ``day`` to the table of loads at ``table``.

    The table is partitioned by ``calendar_date``, and within it by the day of delivery. Each
    load goes to its own business day, however late it comes. Only loads that the table does
    not hold yet are written, as new files, so delivering a batch again writes nothing,
    completes a delivery that was interrupted, and never touches other partitions. The
    table is read only in the business days of the batch, and there only its ids.
    Copies within a batch are stored once. One delivery may run at a time.
    """
    days = [row[0] for row in batch.select("calendar_date").distinct().collect()]
    if days:
        known = read_delivered_loads(spark, table).where(F.col("calendar_date").isin(days)).select("load_id")
        new = batch.dropDuplicates(["load_id"]).join(known, "load_id", "left_anti").withColumn("delivered_on", F.lit(day))
        new.hint("rebalance", "calendar_date").write.mode("append").partitionBy("calendar_date", "delivered_on").parquet(table)


def delivery_report(spark: SparkSession, table: str) -> DataFrame:
    """For each delivery and business day in it: the loads added, and those of that day in the table afterwards."""
    added = read_delivered_loads(spark, table).groupBy("delivered_on", "calendar_date").agg(F.count("*").alias("n_new"))
    so_far = F.sum("n_new").over(Window.partitionBy("calendar_date").orderBy("delivered_on"))
    return added.select("delivered_on", "calendar_date", "n_new", so_far.alias("n_total"))


def trailer_table_daily_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Deliver the loads closed on each UTC day, in order, into a table partitioned by business day.

    Returns the report of all deliveries. Run again with the same ``table``, the job adds
    only loads that are new since.
    """
    table = table or f"{work_dir(spark, 'trailer_loads')}/table"
    loads = _loads(spark, root)
    for (day,) in sorted(loads.select(_utc_day("closed_at")).distinct().collect()):
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        closed = (F.col("closed_at") >= F.lit(start)) & (F.col("closed_at") < F.lit(start + timedelta(days=1)))
        deliver_loads(spark, table, loads.where(closed), day)
    return delivery_report(spark, table)


TRAILER_TABLE_DAILY_LOAD_SQL = """
SELECT closed_at::DATE AS delivered_on, calendar_date, count(*) AS n_new,
       sum(count(*)) OVER (PARTITION BY calendar_date ORDER BY closed_at::DATE)::BIGINT AS n_total
FROM trailer_loads GROUP BY 1, 2
"""
