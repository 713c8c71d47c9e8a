"""Dense ranks, summaries, approximate aggregates, keep-latest, upserts and lookups."""

from __future__ import annotations

import statistics
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from rulefold.operators.merge import latest_per_key, read_current, upsert_latest
from rulefold.operators.shape import conform_schema, filter_ignore_case, lookup_with_default
from rulefold.plans.loads import rank_in_bucket
from rulefold.sources.tables import schema


def test_rank_in_bucket_example(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 5, 4, -4]], "num int")
    got = sorted(tuple(r) for r in rank_in_bucket(df).collect())
    assert got == sorted([(1, 1, 1), (2, 2, 1), (3, 0, 1), (4, 1, 2), (5, 2, 2), (4, 1, 2), (-4, -1, 1)])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_latest_per_day_equals_latest_per_key(spark, zone):
    # Reports made up for the test: gaps, two times on one day, days before 1970, NULL in every key and value,
    # corrections, copies, and two rows of one id that differ. Clocks in New York change on day 18330 (2020-03-08).
    names, days = [("A", "P"), ("A", None), (None, None)], [None, -8, -1, 0, 6, 7, 18329, 18330, 18331]
    rows = [(i % 40 or None, r, p, d, h, None if i % 5 == 0 else i * 1.5) for i, ((r, p), d, h, _) in enumerate(product(names, days, [0, 7, 30], range(2)))]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        reports = spark.createDataFrame(rows + rows[::7], "id long, region string, part string, day int, hour int, value double").repartition(5)
        reports = reports.withColumn("time", F.timestamp_seconds(F.col("day") * 86400 + F.col("hour") * 3600))
        for day, df in (("day", reports.drop("time", "hour")), ("time", reports.drop("day", "hour")), ("day", reports.drop("time", "hour").limit(0))):
            keys = ["region", day, "part"]
            got, want = latest_per_key(df, keys, ["id"], day=day), latest_per_key(df, keys, ["id"])
            assert got.dtypes == want.dtypes == df.dtypes
            assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latest_per_key_and_upsert_laws(spark, tmp):
    cols = "k string, ts long, src string, v string"
    a = spark.createDataFrame([("x", 1, "f1", "old"), ("x", 2, "f1", "new"), (None, 1, "f1", "n1"), ("y", 5, "f2", "y5")], cols)
    b = spark.createDataFrame([("x", 2, "f2", "newer"), ("y", 4, "f9", "y4"), (None, 3, "f1", "n3")], cols)
    want = {("x", "newer"), ("y", "y5"), (None, "n3")}
    assert {(r.k, r.v) for r in latest_per_key(a.unionByName(b), ["k"], ["ts", "src"]).collect()} == want
    for order in ([a, b], [b, a], [a, b, b, a]):
        target = f"{tmp}/t{len(order)}{id(order)}"
        for batch in order:
            upsert_latest(spark, target, batch, ["k"], ["ts", "src"])
        assert {(r.k, r.v) for r in read_current(spark, target).collect()} == want


def test_lookup_never_repeats_or_drops(spark):
    obs = spark.createDataFrame([(1, 0), (2, 5), (3, None), (4, 0)], "obs_id long, cid int")
    dim = spark.createDataFrame([(0, "Zero "), (0, "Zero "), (1, "One")], "city_id int, city_name string")
    out = {r.obs_id: r.city_name for r in lookup_with_default(obs, dim, "cid", "city_id", "city_name", "Unknown City").collect()}
    assert out == {1: "Zero ", 2: "Unknown City", 3: "Unknown City", 4: "Zero "}


def test_conform_schema(spark):
    df = spark.createDataFrame([("a", "7", "X", 1)], "NAME string, Age string, classification string, extra int")
    record = StructType(schema("name STRING, age INT, classification STRING").fields)
    assert [tuple(r) for r in conform_schema(df, record).collect()] == [("a", 7, "X")]
    with pytest.raises(ValueError, match="missing|lacks"):
        conform_schema(df.drop("Age"), record)


@pytest.mark.parametrize("country,target", [("INDIA", "fatalities"), ("india", "FATALITIES"), ("India", "Fatalities")])
def test_filter_ignore_case_law(spark, country, target):
    rows = [("India", "Fatalities"), ("india", "fatalities"), (" India", "Fatalities"), (None, "Fatalities"), ("India", "ConfirmedCases")]
    df = spark.createDataFrame(rows, "c string, t string")
    got = sorted(tuple(r) for r in filter_ignore_case(df, {"c": country, "t": target}).collect())
    assert got == [("India", "Fatalities"), ("india", "fatalities")]


# Characters whose lower case is, or contains, an ASCII letter: ASCII letters, the Kelvin
# sign and the dotted capital I; plus a few others, spaces and punctuation.
_CASE_CHARS = "aAiIkKnNdDsSKİıß éÉ-1"


@settings(max_examples=30, deadline=None)
@given(
    st.text(alphabet=_CASE_CHARS, min_size=0, max_size=5),
    st.lists(st.one_of(st.none(), st.text(alphabet=_CASE_CHARS, max_size=6)), min_size=1, max_size=40),
)
def test_filter_ignore_case_range_keeps_every_match(spark, value, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "id int, c string")
    got = sorted(r.id for r in filter_ignore_case(df, {"c": value}).collect())
    want = sorted(r.id for r in df.where(F.lower("c") == F.lit(value.lower())).collect())
    assert got == want


def test_cast_by_position(spark):
    from rulefold.operators.shape import cast_by_position

    df = spark.createDataFrame([("ann", "12", "x"), ("bo", "n/a", "y"), ("cy", "99999999999", "z")], "_c0 string, _c1 string, _c2 string")
    two = cast_by_position(df, schema("name STRING, age INT"))
    assert two.columns == ["name", "age"]
    assert [tuple(r) for r in two.orderBy("name").collect()] == [("ann", 12), ("bo", None), ("cy", None)]
    short = cast_by_position(df.select("_c0"), schema("name STRING, age INT"))
    assert [tuple(r) for r in short.orderBy("name").collect()] == [("ann", None), ("bo", None), ("cy", None)]
