"""Line numbering under any split size, header/footer skipping, the untidy readers and compaction."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rulefold.sources import compact, fs, parts, sinks
from rulefold.sources.compact import TargetExistsError, compact_files
from rulefold.sources.lines import line_index, read_single_file_lines, scan_lines, skip_header_footer
from rulefold.sources.tables import LANDED_FILES, schema


def body_lines(body: str) -> list[str]:
    """Plain-Python model: split at LF, a final LF adds no line, one trailing CR removed."""
    if body == "":
        return []
    if body.endswith("\n"):
        body = body[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]


def write_files(root: str, files: dict[str, str]) -> None:
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))


def parts_joined(monkeypatch, module) -> list[int]:
    """How many part files each later join in ``module`` puts together."""
    counts, join = [], module.join_parts
    monkeypatch.setattr(module, "join_parts", lambda spark, names, target: counts.append(len(names)) or join(spark, names, target))
    return counts


@contextmanager
def tiny_splits(spark, size: int):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, str(size))
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


SAMPLE = {
    "a/big.txt": "".join(f"line {i}\r\n" if i % 3 else f"line {i}\n" for i in range(3000)),
    "a/no_final_newline.txt": "x\ny\nz",
    "b/empty.txt": "",
    "b/only_newline.txt": "\n",
    "b/blank_lines.txt": "\n\n a \n",
    "c/ü names.txt": "é\r\nß\r",
}


@pytest.mark.parametrize("split", [37, 1000, 1 << 27])
def test_line_index_any_split(spark, tmp, split):
    write_files(tmp, SAMPLE)
    with tiny_splits(spark, split):
        got = line_index(scan_lines(spark, tmp)).collect()
    by_file: dict[str, list] = {}
    for r in got:
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line, r.n_lines))
    expected = {p: body_lines(b) for p, b in SAMPLE.items() if body_lines(b)}
    assert set(by_file) == set(expected)
    for p, lines in expected.items():
        rows = sorted(by_file[p])
        assert [r[0] for r in rows] == list(range(len(lines)))
        assert [r[1] for r in rows] == lines
        assert {r[2] for r in rows} == {len(lines)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab\r\n,", max_size=30), min_size=1, max_size=4), st.sampled_from([5, 17, 4096]))
def test_line_index_property(spark, bodies, split):
    import tempfile

    root = tempfile.mkdtemp(prefix="lines-")
    files = {f"f{i}.txt": b for i, b in enumerate(bodies)}
    write_files(root, files)
    with tiny_splits(spark, split):
        got = sorted((r.file_path, r.line_no, r.line) for r in line_index(scan_lines(spark, root)).collect())
    want = sorted((p, i, ln) for p, b in files.items() for i, ln in enumerate(body_lines(b)))
    assert got == want


# Files with banners, trailers, ragged rows and blank names (made up for the test).
CSV_FILES = {
    "csv_normal.csv": ("NAME,CLASS,ADDRESS\nA,1,X\nB,2,Y\nC,3,Z\nD,4,W\nE,5,V\n", ",", 0, 0, True),
    "less_header.csv": ("NAME,CLASS,\nA,1,x\nB,2,y\nC,3,z\nD,4,w\nE,5,v\nTRAILER 5\n", ",", 0, 1, True),
    "less_header_tab.csv": ("NAME\tCLASS\nA\t1\tx\nB\t2\ty\nC\t3\tz\nD\t4\tw\nE\t5\tv\nEND", "\t", 0, 1, True),
    "blank_name.csv": ("NAME2,CLASS3,    \nA,1,x\nB,x,y\nC,3\nD,,w\nE,5,v\nEND\n", ",", 0, 1, True),
    "skip_header_footer.csv": (
        "BANNER 1\nBANNER 2\nrollno,name,class\n1, ann, arts\n2, bob, science\n3, cy, commerce\nF1\nF2\n", ",", 2, 2, True,
    ),
    "skip_empty.csv": ("HEADER\nFOOTER\n", ",", 1, 1, False),
    "pipes.csv": ("a|b|c\n1|2|\n|||\n\n4|5|6|7\n", "|", 0, 0, True),
}


@pytest.fixture()
def landed(spark, tmp):
    write_files(tmp, {p: v[0] for p, v in CSV_FILES.items()})
    rows = [
        (p, "people_csv", "delimited", sep, h, f, names, None, None)
        for p, (_, sep, h, f, names) in CSV_FILES.items()
    ]
    manifest = spark.createDataFrame(rows, LANDED_FILES).drop("body")
    return tmp, manifest


def test_compact_files_and_modes(spark, tmp):
    parts = {"p/part-0.csv": "h1,h2\n1,2\n", "p/part-1.csv": "h1,h2\r\n3,4", "p/part-2.csv": "", "p/skip.txt": "no\n"}
    more = {"q/part-0.csv": "h1,h2\n5,6\n", "q/part-1.csv": "h1,h2\n7,8\n"}
    write_files(tmp, {**parts, **more})
    target = os.path.join(tmp, "out", "merged.csv")
    os.makedirs(os.path.dirname(target))
    compact_files(spark, os.path.join(tmp, "p"), target, mode="error")
    lines = lambda: [r.line for r in read_single_file_lines(spark, target).orderBy("line_no").collect()]
    assert lines() == ["h1,h2", "1,2", "3,4"]
    assert open(target).read().endswith("3,4\n")
    with pytest.raises(TargetExistsError):
        compact_files(spark, os.path.join(tmp, "q"), target, mode="error")
    compact_files(spark, os.path.join(tmp, "q"), target, mode="ignore")
    assert lines() == ["h1,h2", "1,2", "3,4"]
    compact_files(spark, os.path.join(tmp, "q"), target, mode="append")
    assert lines() == ["h1,h2", "1,2", "3,4", "5,6", "7,8"]
    compact_files(spark, os.path.join(tmp, "q"), target, mode="overwrite")
    assert lines() == ["h1,h2", "5,6", "7,8"]
    assert os.path.exists(os.path.join(tmp, "p", "part-0.csv"))
    assert [n for n in os.listdir(os.path.dirname(target)) if not n.startswith(".")] == ["merged.csv"]


def test_joined_files_keep_the_order_of_their_parts(spark, tmp, monkeypatch):
    monkeypatch.setattr(parts, "SLICE_BYTES", 1000)
    write_files(tmp, {"a": "x" * 2500 + "\n", "b": "", "c": "é" * 600, "d": "\n"})
    names, whole = [os.path.join(tmp, n) for n in "abcd"], "x" * 2500 + "\n" + "é" * 600 + "\n"
    assert [s[3] for s in parts.slices([2501, 0, 1200, 1], 1000)] == [1000, 1000, 501, 1000, 200, 1]
    parts.join_parts(spark, names, os.path.join(tmp, "joined"))
    assert open(os.path.join(tmp, "joined"), encoding="utf-8").read() == whole
    # Without checksums, Hadoop's local file system joins files itself, as HDFS does.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    conf.set("fs.file.impl.disable.cache", "true")
    monkeypatch.setattr(fs, "is_local", lambda *_: False)
    try:
        assert parts.can_join(spark, tmp)
        parts.join_parts(spark, names, os.path.join(tmp, "by_store"))
    finally:
        conf.unset("fs.file.impl")
        conf.unset("fs.file.impl.disable.cache")
    assert open(os.path.join(tmp, "by_store"), encoding="utf-8").read() == whole


def test_many_tasks_write_a_merged_file(spark, tmp, monkeypatch):
    write_files(tmp, {f"p/part-{i}.csv": "h\n" + "".join(f"{i} {j}\n" for j in range(3000)) for i in range(3)})
    target = os.path.join(tmp, "merged.csv")
    joined, whole = parts_joined(monkeypatch, compact), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(whole, "false")
    try:
        compact_files(spark, os.path.join(tmp, "p"), target, mode="overwrite")
    finally:
        spark.conf.unset(whole)
    want = ["h", *(f"{i} {j}" for i in range(3) for j in range(3000))]
    assert [r.line for r in read_single_file_lines(spark, target).orderBy("line_no").collect()] == want
    assert joined[0] > 1
    # A file that Hadoop wrote has checksums beside it, which must not meet other content.
    spark.range(9).coalesce(1).write.csv(os.path.join(tmp, "old"))
    fs.replace(spark, fs.data_files(spark, os.path.join(tmp, "old"), ".csv")[0], target)
    compact_files(spark, os.path.join(tmp, "p"), target, mode="overwrite")
    assert read_single_file_lines(spark, target).count() == len(want)


@pytest.mark.parametrize("text", ["'a, \"b'", "'a\n\n\"b\r\n'"])
def test_many_tasks_write_and_read_a_single_csv(spark, tmp, monkeypatch, text):
    df = spark.range(0, 4000, 1, 4).select("id", F.when(F.col("id") % 7 == 0, text).otherwise(" x").alias("t"))
    joined = parts_joined(monkeypatch, sinks)
    for rows in (df.limit(5), df):
        path = sinks.write_single_csv(rows, os.path.join(tmp, "out"), **sinks.ROUND_TRIP_OPTIONS)
    assert joined[-1] == 5
    assert fs.data_files(spark, os.path.join(tmp, "out")) == [path]
    assert os.listdir(tmp) == ["out"]
    with tiny_splits(spark, 4096):
        back = sinks.read_csv_round_trip(spark, path, schema("id BIGINT, t STRING"))
        assert back.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_line_index_reads_gzip_files_whole(spark, tmp):
    import gzip

    plain = "".join(f"row {i}\n" for i in range(2000))
    with gzip.open(os.path.join(tmp, "big.txt.gz"), "wt", encoding="utf-8") as fh:
        fh.write(plain)
    with open(os.path.join(tmp, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("x\ny\n")
    with tiny_splits(spark, 512):
        rows = line_index(scan_lines(spark, tmp)).collect()
    got = sorted((r.file_path, r.line_no, r.n_lines, r.line) for r in rows)
    want = sorted(
        [("big.txt.gz", i, 2000, f"row {i}") for i in range(2000)] + [("small.txt", 0, 2, "x"), ("small.txt", 1, 2, "y")]
    )
    assert got == want
