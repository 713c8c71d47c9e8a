"""CSV files whose quoted fields may hold separators, quotes and line feeds, read in parallel.

Spark reads such files one task each, because a line feed may or may not end a record.
Here the quotes decide: a line feed belongs to a field exactly if an odd number of quotes
stands before it in the file. Lines are read from all splits at once, quotes are added up
within each split and then over the splits, and only records of several lines are put
together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.session import broadcast_if_bounded, reliable_checkpoint, stored_columns
from rulefold.sources.csv import CORRUPT_COLUMN
from rulefold.sources.lines import scan_lines

# Quotes are doubled inside a field; a backslash is an ordinary character.
QUOTED_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def quoted_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of every CSV file under ``root`` as text: ``file_path``, ``first`` (of its file) and ``record``.

    A line feed outside quotes ends a record, with the carriage return before it, if any.
    A quote that is never closed makes the rest of its file no record.
    """
    scan = scan_lines(spark, root, keep_returns=True)
    scan = stored_columns(scan.withColumn("__odd", (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2))
    splits = reliable_checkpoint(scan.groupBy("file_path", "__block").agg(F.sum("__odd").alias("__turns"), F.min("__id").alias("__min")))
    earlier = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    splits = splits.select(
        "file_path", "__block", F.coalesce(F.sum("__turns").over(earlier), F.lit(0)).alias("__before"), F.sum("__turns").over(whole).alias("__all"),
        F.when(F.col("__block") == F.min("__block").over(whole), F.col("__min")).alias("__first"),
    )
    # Lines with an odd number of quotes open or close a region of several lines.
    in_split = Window.partitionBy("file_path", "__block").orderBy("__id").rowsBetween(Window.unboundedPreceding, -1)
    lines = scan.withColumn("__own", F.coalesce(F.sum("__odd").over(in_split), F.lit(0))).join(broadcast_if_bounded(reliable_checkpoint(splits)), ["file_path", "__block"])
    turns = F.col("__before") + F.col("__own")
    lines = lines.select(
        "file_path", (F.col("__id") == F.coalesce("__first", F.lit(-1))).alias("first"), F.struct("__block", "__id", "line").alias("__line"), "line",
        F.floor(turns / 2).alias("__region"), ((turns % 2 == 1) | (F.col("__odd") == 1)).alias("__several"), "__all",
    )
    closed = lines.where(F.col("__several") & (2 * F.col("__region") + 2 <= F.col("__all")))
    joined = closed.groupBy("file_path", "__region").agg(F.max("first").alias("first"), F.sort_array(F.collect_list("__line")).alias("__lines"))
    records = lines.where(~F.col("__several")).select("file_path", "first", "line").union(joined.select("file_path", "first", F.array_join("__lines.line", "\n")))
    return records.select("file_path", "first", F.regexp_replace("line", "\r\\z", "").alias("record"))


def read_quoted_csv(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """The fields of every CSV record under ``root`` that has exactly the fields ``names``, as text.

    The first record of each file holds its own names and is left out. An empty field,
    quoted or not, is NULL; all other text stays as it is. Records with fewer or more
    fields are discarded.
    """
    fields = ", ".join(f"`{n}` string" for n in [*names, CORRUPT_COLUMN])
    rows = quoted_records(spark, root).where(~F.col("first") & (F.col("record") != ""))
    parsed = rows.select("file_path", F.from_csv("record", fields, QUOTED_OPTIONS).alias("f"))
    return parsed.where(F.col(f"f.{CORRUPT_COLUMN}").isNull()).select("file_path", *[F.nullif(F.col(f"f.`{n}`"), F.lit("")).alias(n) for n in names])
