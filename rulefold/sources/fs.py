"""File system calls through Hadoop's FileSystem, so every path Spark can read works here too.

PySpark has no public API for listing, renaming or deleting files, so these few
helpers are the only place that reaches the JVM for it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that tasks reach the same store as Spark does."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().toString()


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` without its scheme, as programs outside Hadoop name a local file."""
    return _fs(spark, path)[1].toUri().getPath()


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a local or mounted folder."""
    return qualified(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Callers pass only paths their own run created or consumed."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        raise OSError(f"could not delete {path}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the visible files directly under ``path`` ending in ``suffix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(s.getPath().toString())
    return sorted(out)


def size(spark: SparkSession, path: str) -> int:
    """Bytes in the file ``path``."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def can_concat(spark: SparkSession, path: str) -> bool:
    """Whether the store of ``path`` joins files itself, without reading them."""
    fs, p = _fs(spark, path)
    return bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def concat(spark: SparkSession, parts: list[str], target: str) -> None:
    """Let the store join ``parts``, none of them empty, into the new file ``target`` beside them."""
    create_empty(spark, target)
    fs, p = _fs(spark, target)
    sc = spark.sparkContext
    paths = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        paths[i] = sc._jvm.org.apache.hadoop.fs.Path(part)
    fs.concat(p, paths)


def create_empty(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing a file already at ``dst`` in one rename."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    opts = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dst_path, opts)
