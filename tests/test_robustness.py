"""Results that must not depend on cluster size, interruptions, file layout or unusual characters.

All texts, names and broken records here are made up for the tests.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from rulefold.functions.text import line_tokens, pad_fields, strict_int
from rulefold.operators.merge import read_current, upsert_latest
from rulefold.operators.shape import filter_ignore_case
from rulefold.plans.streams import line_stream_word_count, stream_word_count_complete, topic_consume_render
from rulefold.plans.topics import parse_person_update
from rulefold.sources.lines import line_index, scan_lines
from rulefold.sources.sinks import ROUND_TRIP_OPTIONS, escape_null_marker, read_csv_round_trip
from rulefold.sources.tables import TOPIC_MESSAGES, schema

PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


def test_line_numbers_survive_a_change_of_parallelism(spark, tmp):
    with open(f"{tmp}/long.txt", "w") as f:
        f.writelines(f"line {i}\n" for i in range(200_000))
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        spark.conf.set(PARALLELISM, "4")
        indexed = line_index(scan_lines(spark, tmp))
        spark.conf.set(PARALLELISM, "12")
        wrong = indexed.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string"))).count()
        assert (indexed.count(), wrong) == (200_000, 0)
    finally:
        spark.conf.unset(PARALLELISM)
        spark.conf.set("spark.sql.files.openCostInBytes", open_cost)


def test_merge_continues_after_an_interrupted_one(spark, tmp):
    rows = lambda v: spark.createDataFrame([(1, v)], "k int, v int")
    upsert_latest(spark, f"{tmp}/t", rows(1), ["k"], ["v"])
    rows(9).write.parquet(f"{tmp}/t/v=0000000002")
    os.remove(f"{tmp}/t/v=0000000002/_SUCCESS")
    upsert_latest(spark, f"{tmp}/t", rows(3), ["k"], ["v"])
    assert [tuple(r) for r in read_current(spark, f"{tmp}/t").collect()] == [(1, 3)]


def test_topic_streams_read_folders_of_part_files(spark, tmp):
    rows = [("chatter", 0, i, None, f"a b{i % 2}", None) for i in range(30)]
    messages = spark.createDataFrame(rows, TOPIC_MESSAGES)
    messages.repartition(3).write.parquet(f"{tmp}/topic_messages.parquet")
    assert {tuple(r)[:2] for r in stream_word_count_complete(spark, tmp).collect()} == {("a", 30), ("b0", 15), ("b1", 15)}
    assert topic_consume_render(spark, tmp).count() == 30


def test_tokens_of_a_long_run_of_other_characters(spark):
    df = spark.createDataFrame([("я" * 200_000 + "a",)], "line string")
    began = time.time()
    assert df.select(F.size(line_tokens("line"))).first()[0] == 200_001
    assert time.time() - began < 30


def test_json_updates_must_be_whole_and_strict(spark):
    good = '{"name": "Ada", "age": 36}'
    bad = [good + " x", good + "}", "{'name': 'Ada', 'age': 36}", good + "," + good, good + "],[" + good, "[1]", "", None]
    df = spark.createDataFrame([(v,) for v in [good, f" {good} ", *bad]], "v string")
    got = [tuple(r[0]) for r in df.select(parse_person_update(F.col("v"))).collect()]
    assert got == [("Ada", 36)] * 2 + [(None, None)] * len(bad)


def test_fields_numbers_and_case(spark):
    df = spark.createDataFrame([("12\r", "fatalitieſ", 0), ("12", "FATALITIES", 2)], "n string, t string, w int")
    assert [r[0] for r in df.select(strict_int("n")).collect()] == [None, 12]
    assert [r[0] for r in df.select(pad_fields(F.split("n", "2"), F.col("w"))).collect()] == [[], ["1", ""]]
    assert filter_ignore_case(df, {"t": "Fatalities"}).count() == 2


def test_csv_values_keep_their_line_breaks(spark, tmp):
    rows = [("x\ny", 'a "b", c'), (" p ", ""), (None, "\r\nq")]
    spark.createDataFrame(rows, "a string, b string").coalesce(1).write.options(**ROUND_TRIP_OPTIONS).csv(f"{tmp}/csv")
    got = read_csv_round_trip(spark, f"{tmp}/csv", schema("a STRING, b STRING")).collect()
    assert {r.a for r in got} == {"x\ny", " p ", None} and len(got) == 3


def test_csv_tells_null_from_text_like_its_marker(spark, tmp):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "N", "\\", "a\\", '\\"', '"', '""', "\\n", "a\\N", "\\N ", ",\\N", " "]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    written = escape_null_marker(spark.createDataFrame(rows, "i int, a string, b string"))
    written.coalesce(1).write.options(**ROUND_TRIP_OPTIONS).csv(f"{tmp}/csv")
    got = read_csv_round_trip(spark, f"{tmp}/csv", schema("i INT, a STRING, b STRING")).collect()
    assert sorted(map(tuple, got)) == rows


def test_merge_leaves_other_buckets_alone(spark, tmp):
    table = lambda ids, v: spark.createDataFrame([(k, v) for k in ids], "k long, v int")
    upsert_latest(spark, f"{tmp}/t", table(range(100), 1), ["k"], ["v"], buckets=8)
    before = set(read_current(spark, f"{tmp}/t").inputFiles())
    merged = upsert_latest(spark, f"{tmp}/t", table([7], 2), ["k"], ["v"])
    after = set(merged.inputFiles())
    assert len(before) == 8 and len(before & after) == 7
    assert {tuple(r) for r in merged.collect()} == {(k, 2 if k == 7 else 1) for k in range(100)}
    upsert_latest(spark, f"{tmp}/t", table([], 3), ["k"], ["v"])
    assert set(read_current(spark, f"{tmp}/t").inputFiles()) == after
    assert upsert_latest(spark, f"{tmp}/empty", table([], 1), ["k"], ["v"]).count() == 0


def test_complete_counts_keep_two_batches(spark, tmp):
    os.makedirs(f"{tmp}/in")
    for i in range(12):
        with open(f"{tmp}/in/{i}.txt", "w") as f:
            f.write("again\n")
    counts = line_stream_word_count(spark, f"{tmp}/in", f"{tmp}/base", max_files=1)
    assert [tuple(r)[:2] for r in counts.collect()] == [("again", 12)]
    assert sorted(n for n in os.listdir(f"{tmp}/base/sink") if n.startswith("batch_id=")) == ["batch_id=10", "batch_id=11"]
