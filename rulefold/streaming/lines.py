"""Unbounded streams of text lines.

A folder source reads each new file once, as it arrives, and its checkpoint
remembers which files were read, so a restarted query neither loses nor repeats
lines. A socket source reads lines from ``host:port``; it keeps no position, so it
suits demonstrations rather than production jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_line_stream(
    spark: SparkSession,
    folder: str | None = None,
    *,
    host: str | None = None,
    port: int | None = None,
    max_files: int | None = None,
    glob_filter: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of lines in column ``value``, from a folder or a socket."""
    if host is not None:
        if folder is not None or port is None:
            raise ValueError("give either a folder, or a host and a port")
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    if folder is None:
        raise ValueError("give either a folder, or a host and a port")
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    return reader.text(folder)
