"""Merge part files into one named file, keeping one header, under the usual save modes.

Parts are read as numbered lines (:mod:`rulefold.sources.lines`), ordered by path
and line with a parallel range sort, written in that order by many tasks, and joined
(:mod:`rulefold.sources.parts`); one task writes them only where the store cannot join
files. The result is written to a staging folder first and renamed into place, so a
failed merge leaves the target as it was.

Source folders are never deleted here: the caller removes its input once the merge
has returned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.session import reliable_checkpoint
from rulefold.sources import fs
from rulefold.sources.lines import line_index, read_single_file_lines, scan_lines, split_offsets
from rulefold.sources.parts import can_join, join_parts

SAVE_MODES = ("error", "errorifexists", "ignore", "overwrite", "append")


class TargetExistsError(FileExistsError):
    """The target file exists and the save mode is ``error``."""


def merged_lines(spark: SparkSession, src_dir: str, suffix: str, header: bool, drop_first_header: bool = False) -> DataFrame:
    """Lines of the merged parts with an ordering key: ``file_path``, ``line_no``, ``line``.

    With ``header`` the first part that has lines keeps its first line and every other
    part loses its first line; ``drop_first_header`` drops that remaining one too.
    """
    scan = reliable_checkpoint(scan_lines(spark, src_dir, glob_filter=f"*{suffix}"))
    offsets = split_offsets(scan)
    idx = line_index(scan, offsets=offsets)
    if not header:
        return idx.select("file_path", "line_no", "line")
    keep = F.col("line_no") > 0
    if not drop_first_header:
        # The split table has one row per split, so finding the first part is cheap.
        first_part = offsets.agg(F.min("file_path")).first()[0]
        keep = keep | (F.col("file_path") == F.lit(first_part))
    return idx.where(keep).select("file_path", "line_no", "line")


def compact_files(
    spark: SparkSession,
    src_dir: str,
    target: str,
    suffix: str = ".csv",
    mode: str = "error",
    header: bool = True,
) -> str:
    """Merge the ``suffix`` parts under ``src_dir`` (in path order) into the file ``target``.

    ``error`` fails if the target exists, touching nothing; ``ignore`` leaves an
    existing target as it is; ``overwrite`` replaces it; ``append`` adds the new
    lines after the existing ones without a second header. Every line ends with a
    line feed. Returns ``target``.
    """
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    exists = fs.exists(spark, target)
    if exists and mode in ("error", "errorifexists"):
        raise TargetExistsError(target)
    if exists and mode == "ignore":
        return target
    appending = exists and mode == "append"
    new = merged_lines(spark, src_dir, suffix, header, drop_first_header=appending and header)
    ordered = new.select(F.lit(1).alias("__src"), "file_path", "line_no", "line")
    if appending:
        old = read_single_file_lines(spark, target)
        ordered = old.select(F.lit(0).alias("__src"), F.lit("").alias("file_path"), "line_no", "line").unionByName(ordered)
    parent = target.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    order = ("__src", "file_path", "line_no")
    joins = can_join(spark, target)
    # Without a join of parts, one partition is sorted in place: the order of the file must not
    # depend on how partitions of a global sort would be grouped into the single writing task.
    ordered = ordered.sort(*order) if joins else ordered.repartition(1).sortWithinPartitions(*order)
    ordered.select("line").write.text(staging)
    parts = fs.data_files(spark, staging, ".txt")
    if joins:
        # Part files are named by partition, so their names follow the order of the lines.
        join_parts(spark, parts, f"{staging}/merged.txt")
        parts = [f"{staging}/merged.txt"]
    if len(parts) > 1:
        raise OSError(f"expected one merged part, found {len(parts)}")
    if not parts:
        fs.create_empty(spark, f"{staging}/part-empty.txt")
        parts = [f"{staging}/part-empty.txt"]
    fs.replace(spark, parts[0], target)
    fs.delete(spark, staging)
    return target
