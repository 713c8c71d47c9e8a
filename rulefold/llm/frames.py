"""Documents on their way to Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that Spark hands to a Python task at once; by default it counts rows, whatever their length.
BATCH_BYTES = "2m"


def in_small_batches(documents: DataFrame) -> DataFrame:
    """Set the session to batch rows for Python by size, so that long texts do not pile up in memory."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return documents


def with_text(documents: DataFrame, keep: list[str]) -> DataFrame:
    """``document``, a struct of the columns named in ``keep``, beside ``text``, so that no names clash."""
    packed = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")
    return in_small_batches(documents).select(packed, F.col("text").cast("string"))
