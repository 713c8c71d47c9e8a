"""Join part files into one file without passing their bytes through a single task.

How depends on the store. In a local or mounted folder, many tasks copy slices of the
parts to their places in the file at once. HDFS joins the parts itself. Other stores can
do neither: there, callers write the file with one task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from rulefold.sources import fs

SLICE_BYTES = 64 * 1024 * 1024
_BUFFER_BYTES = 1024 * 1024


def can_join(spark: SparkSession, path: str) -> bool:
    """Whether a file made by :func:`join_parts` may be put at ``path``.

    A local file that Hadoop wrote has its checksums in a second file, which a joined file
    lacks. In its place the old checksums would make every read fail.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    return (fs.is_local(spark, path) and not fs.exists(spark, f"{folder}/.{name}.crc")) or fs.can_concat(spark, path)


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut parts of these sizes into slices of at most ``most`` bytes: part, start in the part, start in the joined file, length."""
    before = 0
    for part, size in enumerate(sizes):
        for start in range(0, size, most):
            yield part, start, before + start, min(most, size - start)
        before += size


def _copy(source: str, start: int, target: str, at: int, length: int) -> None:
    """Copy bytes to their place in ``target``; doing it again changes nothing."""
    with open(source, "rb") as read, open(target, "r+b") as write:
        read.seek(start)
        write.seek(at)
        while length:
            data = read.read(min(_BUFFER_BYTES, length))
            if not data:
                raise OSError(f"{source} ended {length} bytes early")
            write.write(data)
            length -= len(data)


def join_parts(spark: SparkSession, parts: list[str], target: str) -> None:
    """Write the bytes of ``parts``, in this order, to the new file ``target`` in the same folder.

    The parts may be gone afterwards.
    """
    sizes = [fs.size(spark, p) for p in parts]
    if fs.is_local(spark, target):
        paths, to = [fs.plain_path(spark, p) for p in parts], fs.plain_path(spark, target)
        open(to, "xb").close()
        work = [(paths[part], start, to, at, length) for part, start, at, length in slices(sizes, SLICE_BYTES)]
        if work:
            spark.sparkContext.parallelize(work, len(work)).foreach(lambda piece: _copy(*piece))
    elif any(sizes):
        fs.concat(spark, [p for p, size in zip(parts, sizes, strict=True) if size], target)
    else:
        fs.create_empty(spark, target)
    if fs.size(spark, target) != sum(sizes):
        raise OSError(f"{target} has {fs.size(spark, target)} bytes instead of {sum(sizes)}")
