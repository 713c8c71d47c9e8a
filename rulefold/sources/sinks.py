"""CSV sinks: parallel writes, single-part writes, and options that round-trip values exactly."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rulefold.sources import fs
from rulefold.sources.parts import can_join, join_parts
from rulefold.sources.quoted import quoted_records

# Options under which strings survive a write and a read unchanged: spaces are kept,
# the empty string is written quoted (""), quotes are doubled, and NULL is written as \N.
# Text that looks like this marker gets one more backslash (``escape_null_marker``).
ROUND_TRIP_OPTIONS = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "error", **options) -> None:
    """Parallel CSV write, one part per task; fails if ``path`` exists unless another mode is given."""
    df.write.mode(mode).options(header=header, **options).csv(path)


def write_single_csv(df: DataFrame, path: str, header: bool = True, **options) -> str:
    """Replace ``path`` with exactly one CSV part file and return that file's path.

    Tasks write parts in parallel, which are then joined (:mod:`rulefold.sources.parts`).
    One task writes the file only where the store cannot join files, or for an
    ``encoding`` that may mark the start of each file.
    """
    spark = df.sparkSession
    if {"encoding", "charset"} & {k.lower() for k in options} or not can_join(spark, path):
        df.repartition(1).write.mode("overwrite").options(header=header, **options).csv(path)
        return _only_part(spark, path)
    first = df.limit(0).coalesce(1)
    staging = f"{path.rstrip('/')}-staging-{uuid.uuid4().hex}"
    if header:
        write_csv(first, staging, **options)
    names = fs.data_files(spark, staging)
    write_csv(df, staging, header=False, mode="append", **options)
    parts = names + [p for p in fs.data_files(spark, staging) if p not in names]
    if not parts or not all(p.endswith(".csv") for p in parts):
        raise OSError(f"expected CSV part files in {staging}, found {parts[:3]}")
    joined = f"{staging}/part-00000-{uuid.uuid4()}.csv"
    join_parts(spark, parts, joined)
    # Spark replaces the folder; the file with all rows then takes the place of the names alone.
    write_csv(first, path, mode="overwrite", **options)
    fs.delete(spark, _only_part(spark, path))
    fs.rename(spark, joined, f"{path.rstrip('/')}/{joined.rsplit('/', 1)[1]}")
    fs.delete(spark, staging)
    return _only_part(spark, path)


def _only_part(spark: SparkSession, path: str) -> str:
    parts = fs.data_files(spark, path, ".csv")
    if len(parts) != 1:
        raise OSError(f"expected one part file in {path}, found {len(parts)}")
    return parts[0]


def _change_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema])


def escape_null_marker(df: DataFrame) -> DataFrame:
    """Put a backslash before every text that is ``\\N``, or became so by this rule, before writing it."""
    return _change_text(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def read_csv_round_trip(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written with :data:`ROUND_TRIP_OPTIONS` and escaped markers back to the same values, line breaks included.

    Large files are read by many tasks. If every line closes the quotes it opens, each
    line is a record, and Spark's reader may start at any line. Otherwise the quotes of
    the whole file tell where its records end (:mod:`rulefold.sources.quoted`).
    """
    lines = spark.read.text(path, lineSep="\n")
    # Spark's reader would also skip a line of nothing but spaces, which can be a record of one field.
    open_quote = F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1
    if lines.where(open_quote | F.col("value").rlike(r"^[\x00-\x20]*\z")).isEmpty():
        rows = spark.read.options(**ROUND_TRIP_OPTIONS, lineSep="\n").schema(schema).csv(path)
    else:
        options = {k: str(v) for k, v in ROUND_TRIP_OPTIONS.items() if k != "header"} | {"multiLine": "true", "lineSep": "\n"}
        records = quoted_records(spark, path).where(~F.col("first") & (F.col("record") != ""))
        rows = records.select(F.from_csv("record", schema.toDDL(), options).alias("f")).select("f.*")
    return _change_text(rows, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))
