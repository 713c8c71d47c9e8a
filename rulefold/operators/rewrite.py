"""Deleting rows from a plain Parquet table by rewriting only the files that hold them."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.session import broadcast_if_bounded, reliable_checkpoint
from rulefold.sources import fs

FILE, ROW = "__file", "__row"


def delete_rows(spark: SparkSession, table: str, requests: DataFrame, keys: Sequence[str], when: Column) -> int:
    """Delete the rows that match a request in ``keys`` and ``when``; return the number of files rewritten.

    ``table`` is a folder of Parquet files without partition folders. ``requests`` has one row
    for each value of ``keys``; ``when`` may use its columns and the table's. A first scan reads
    only the columns of the condition and finds the files to rewrite. Each of them is replaced
    by one file of the same name with its remaining rows, in their order, possibly none.

    A replacement is one rename, so readers see a file either before or after it. A run that
    stops halfway leaves rows that the next run deletes, and loses or repeats none. Where the
    store cannot rename in one step, keep readers out meanwhile. One run may work at a time.
    """
    requests = broadcast_if_bounded(reliable_checkpoint(requests))
    path = F.col("_metadata.file_path")
    rows = spark.read.parquet(table)
    held = rows.select("*", path.alias(FILE)).join(requests, list(keys)).where(when).select(FILE, F.xxhash64(FILE)).distinct().collect()
    files = {key: unquote(name.rsplit("/", 1)[1]) for name, key in held}
    if len(files) < len(held):
        raise RuntimeError("two file names have one hash")
    if not files:
        return 0

    # Spark reads no folders whose names start with an underscore.
    table = table.rstrip("/")
    staged = f"{table}/_rewrite-{uuid4().hex}"
    old = spark.read.schema(rows.schema).parquet(*[f"{table}/{name}" for name in files.values()])
    old = old.select("*", F.xxhash64(path).alias(FILE), F.col("_metadata.row_index").alias(ROW))
    left = old.join(requests, list(keys), "left").where(~F.coalesce(when, F.lit(False))).select(FILE, ROW, *rows.columns)
    # All rows of a file go to one task, as when it was written, so each folder gets one file.
    ordered = left.repartition(FILE).sortWithinPartitions(FILE, ROW).drop(ROW)
    ordered.write.option("maxRecordsPerFile", 0).partitionBy(FILE).parquet(f"{staged}/rows")
    for key, name in files.items():
        new = fs.data_files(spark, f"{staged}/rows/{FILE}={key}")
        if not new:
            spark.createDataFrame([], rows.schema).coalesce(1).write.parquet(f"{staged}/none={key}")
            new = fs.data_files(spark, f"{staged}/none={key}")
        fs.replace(spark, new[0], f"{table}/{name}")
    fs.delete(spark, staged)
    return len(files)
