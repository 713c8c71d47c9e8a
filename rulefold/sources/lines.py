"""Text files as numbered lines, whatever their size or how Spark splits them.

Spark reads a large text file as several splits, possibly in different tasks, and a
DataFrame has no row order. To number lines in file order without funnelling a
file through one task:

1. On the text scan itself, tag each line with its split (``file_path``,
   ``file_block_start``) and ``monotonically_increasing_id()``, which increases by
   one per line within a split.
2. Aggregate to one row per split: its line count and smallest id.
3. A running sum of counts per file, ordered by split start, gives each split's
   first line number; the per-file total is the file's line count.
4. Join that small table back: ``line_no = id - min_id + offset``.

The split table has one row per split (about one per 128 MB), so it is
checkpointed, counted and broadcast only under a proven bound. The lines are never
shuffled. How Spark cuts files into splits depends on the cluster's size at that
moment, so the tagged lines are written once and both steps read that copy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.session import broadcast_if_bounded, reliable_checkpoint


def _root_path(spark: SparkSession, root: str) -> str:
    """The path part of ``root`` as it appears inside Spark's file URIs."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    qualified = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)
    return qualified.toUri().getPath().rstrip("/")


def scan_lines(
    spark: SparkSession, root: str, glob_filter: str | None = None, paths: list[str] | None = None, keep_returns: bool = False
) -> DataFrame:
    """Every line of every file under ``root`` (recursively): ``file_path``, ``line`` and split tags.

    With ``paths``, relative to ``root``, only those files are opened.

    Lines end at line feeds only; one trailing carriage return is removed unless
    ``keep_returns`` is set, a final line feed does not start an extra line, and an empty file has no lines.
    ``file_path`` is relative to ``root``.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    if paths is not None:
        hidden = [p for p in paths if p.rsplit("/", 1)[-1].startswith(("_", "."))]
        if hidden:
            raise ValueError(f"Spark does not read files whose names start with _ or . : {hidden[:3]}")
        if not paths:
            return spark.createDataFrame([], "file_path string, __block long, __id long, line string")
    # Characters with a meaning in path patterns are escaped in the names of single files.
    names = None if paths is None else [root.rstrip("/") + "/" + re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    raw = reader.text(root if names is None else names)
    prefix = _root_path(spark, root) + "/"
    # The metadata path is a URI: decode it (a literal '+' must stay a plus sign).
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.substring(full, F.instr(full, F.lit(prefix)) + F.lit(len(prefix)), 1 << 30)
    return raw.select(
        rel.alias("file_path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        (F.col("value") if keep_returns else F.regexp_replace("value", "\r\\z", "")).alias("line"),
    )


def read_lines(spark: SparkSession, root: str, glob_filter: str | None = None) -> DataFrame:
    """One row per line: ``file_path``, ``line`` (no order implied)."""
    return scan_lines(spark, root, glob_filter).select("file_path", "line")


def split_offsets(scan: DataFrame) -> DataFrame:
    """One row per split: file_path, __block, __min, __offset (first line number) and n_lines of the file."""
    splits = scan.groupBy("file_path", "__block").agg(F.count("*").alias("__n"), F.min("__id").alias("__min"))
    splits = reliable_checkpoint(splits)
    earlier = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "file_path", "__block", "__min",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy("file_path")).alias("n_lines"),
    )


def line_index(scan: DataFrame, files: DataFrame | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """Number lines from zero in file order: ``file_path, line_no, n_lines, line`` plus ``files`` columns.

    ``scan`` comes from :func:`scan_lines`. ``files`` is an optional per-file table
    keyed by ``file_path`` (for example skip counts and separators); only files in
    it are kept. ``offsets`` may pass in :func:`split_offsets` of the same scan, which
    must then have been written with :func:`~rulefold.session.reliable_checkpoint`.
    """
    if offsets is None:
        scan = reliable_checkpoint(scan)
        offsets = split_offsets(scan)
    if files is not None:
        offsets = offsets.join(files, "file_path")
    offsets = broadcast_if_bounded(reliable_checkpoint(offsets))
    numbered = scan.join(offsets, ["file_path", "__block"])
    extra = [c for c in offsets.columns if c not in ("file_path", "__block", "__min", "__offset", "n_lines")]
    return numbered.select(
        "file_path",
        (F.col("__id") - F.col("__min") + F.col("__offset")).alias("line_no"),
        "n_lines",
        "line",
        *extra,
    )


def skip_header_footer(indexed: DataFrame, header: str | int = "skip_header", footer: str | int = "skip_footer") -> DataFrame:
    """Keep lines with ``header <= line_no < n_lines - footer`` per file.

    Counts are columns (per file) or constants. Skips longer than the file leave nothing.
    """
    h = F.lit(header) if isinstance(header, int) else F.col(header)
    f = F.lit(footer) if isinstance(footer, int) else F.col(footer)
    return indexed.where((F.col("line_no") >= h) & (F.col("line_no") < F.col("n_lines") - f))


def read_single_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one file with their 0-based numbers: ``line_no``, ``line``."""
    parent, name = path.rsplit("/", 1)
    scan = scan_lines(spark, parent, glob_filter=name).where(F.col("file_path") == name)
    return line_index(scan).select("line_no", "line")

