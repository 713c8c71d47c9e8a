"""Physical plans: where the jobs shuffle, what they broadcast, and what reaches the scan.

The plans are read with adaptive execution off, so the static plan is what is checked.
"""

from __future__ import annotations

import os
from itertools import product
from math import ceil

import pytest
from pyspark.sql import functions as F
from rulefold.plans import cases, loads, people, topics, traffic
from rulefold.plans.forecast import LEVELS, ratio_model
from rulefold.sources.lines import line_index, scan_lines


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_line_index_never_shuffles_lines(spark, tmp, static_plans):
    for i in range(3):
        with open(os.path.join(tmp, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(f"line {j}\n" for j in range(50)))
    p = plan(line_index(scan_lines(spark, tmp)))
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning" not in p and "Exchange rangepartitioning" not in p
    assert "Window" not in p


def test_rule_counts_are_one_partial_and_final_aggregate(spark, root, static_plans):
    p = plan(traffic.traffic_rule_fire_totals(spark, root))
    assert p.count("Exchange") == 1
    assert "partial_sum" in p


def test_filters_and_columns_reach_the_scan(spark, root, static_plans):
    p = plan(people.people_band_counts(spark, root))
    assert "PushedFilters: [IsNotNull(age)]" in p
    assert "ReadSchema: struct<age:int,classification:string>" in p
    p = plan(topics.top_words(spark, root))
    assert "EqualTo(topic,chatter)" in p
    assert "ReadSchema: struct<topic:string,msg_value:string>" in p
    p = plan(traffic.traffic_decision_job(spark, root))
    assert "ReadSchema: struct<obs_id:bigint,cid:int,traffic_light:string,driving_style:string>" in p
    p = plan(cases.case_value_sum_by_country(spark, root))
    assert "ReadSchema: struct<Country_Region:string,Target:string,TargetValue:double>" in p


def test_partition_read_lists_only_its_folder(spark, root, tmp, static_plans):
    table = os.path.join(tmp, "loads")
    loads.write_partitioned_by_date(spark.read.parquet(os.path.join(root, "trailer_loads.parquet")), table)
    p = plan(loads.count_partition(spark, table))
    assert "PartitionFilters: [isnotnull(calendar_date" in p and "2021-05-14" in p


def test_city_lookup_broadcasts_the_checked_dimension(spark, root, static_plans):
    p = plan(traffic.traffic_city_lookup(spark, root))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    # Everything above the broadcast side is the observation side: read and joined in place.
    assert "Exchange hashpartitioning" not in p[: p.index("BroadcastExchange")]


def test_ignore_case_filter_pushes_the_variant_range(spark, root, static_plans):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(cases.case_reports_filter_ignore_case(spark, root))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(Country_Region,INDIA)" in p and "LessThanOrEqual(Country_Region,india)" in p
    # The long s folds to s, so values with an s have no such range.
    assert "GreaterThanOrEqual(Target" not in p and "LessThanOrEqual(Target" not in p


def test_latest_per_key_combines_before_the_shuffle(spark, static_plans):
    from rulefold.operators.merge import latest_per_key

    # One hot key holding most rows: each task sends one partial row per key.
    rows = [(0 if i % 10 else i, i, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, ord int, v string").repartition(4)
    p = plan(latest_per_key(df, ["k"], ["ord"]))
    exchange = p.index("Exchange hashpartitioning(k")
    assert "partial_max" in p[exchange:]
    got = {r.k: (r.ord, r.v) for r in latest_per_key(df, ["k"], ["ord"]).collect()}
    assert got[0] == (299, "v299") and got[10] == (10, "v10")


def first_shuffle_rows(df) -> int:
    """Rows written to the shuffle nearest to the scan, after running the query."""
    df.collect()
    node, found = df._jdf.queryExecution().executedPlan(), None
    while node.children().size():
        if node.nodeName() == "Exchange":
            found = node.metrics().apply("shuffleRecordsWritten").value()
        node = node.children().head()
    return found


@pytest.fixture(scope="module")
def four_weeks(spark, tmp_path_factory):
    """Made-up reports of two regions on 28 days, one value a day, in one file."""
    folder = str(tmp_path_factory.mktemp("reports"))
    rows = [(2 * d + r, f"county {r}", "P", "A", 1000, 1.0, 1_580_000_000 // 86400 * 86400 + d * 86400, "cases", 1.0) for d in range(28) for r in range(2)]
    df = spark.createDataFrame(rows, "Id long, County string, Province_State string, Country_Region string, Population int, Weight double, Date long, Target string, TargetValue double")
    df.withColumn("Date", F.timestamp_seconds("Date")).coalesce(1).write.parquet(f"{folder}/case_reports.parquet")
    return folder


def test_incidence_shuffles_a_region_once_a_week(spark, four_weeks, static_plans):
    df = cases.case_incidence_7day(spark, four_weeks)
    assert first_shuffle_rows(df) <= 2 * 5
    assert df.count() == 2 * 28 and df.agg(F.max("new_7d")).first()[0] == 7.0


def test_national_curve_shuffles_a_region_once_a_week(spark, four_weeks, static_plans):
    df = cases.case_national_curve(spark, four_weeks)
    assert first_shuffle_rows(df) <= 2 * 5
    assert sorted((r.new_value, r.total) for r in df.collect()) == [(2.0, 2.0 * n) for n in range(1, 29)]


def test_latest_reports_shuffle_a_region_once_a_week(spark, four_weeks, static_plans):
    df = cases.case_reports_latest(spark, four_weeks)
    assert first_shuffle_rows(df) <= 2 * 5
    assert sorted(df.collect()) == sorted(spark.read.parquet(f"{four_weeks}/case_reports.parquet").collect())


def test_ingest_lag_combines_before_each_shuffle(spark, root, static_plans):
    p = plan(traffic.traffic_ingest_lag(spark, root))
    assert p.count("Exchange hashpartitioning") == 2
    assert p.index("Exchange hashpartitioning(cid") < p.index("partial_count") < p.index("Exchange hashpartitioning(obs_id")
    assert p.index("Exchange hashpartitioning(obs_id") < p.index("partial_first")
    assert "ReadSchema: struct<obs_id:bigint,cid:int,observed_at:timestamp,ingested_at:timestamp>" in p
    assert "Python" not in p

LAYOUT_QUERIES = [
    cases.case_reports_latest,
    cases.case_day_dense_rank,
    loads.load_rank_in_bucket,
    topics.documents_word_count,
    topics.top_words,
    traffic.traffic_action_counts_by_city,
    people.persons_current_merge,
    people.persons_version_integrity,
    traffic.traffic_ingest_lag,
    cases.case_weekly_totals,
]


def _result(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("query", LAYOUT_QUERIES, ids=[q.__name__ for q in LAYOUT_QUERIES])
def test_results_do_not_depend_on_partitioning(spark, root, query):
    base = _result(query(spark, root))
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k) for k in keys}
    try:
        for parts, adaptive in (("3", "false"), ("37", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            assert _result(query(spark, root)) == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_forecast_ratios_pair_days_without_shuffling_each_horizon(spark, static_plans):
    # Case values made up for the test; NULL provinces are one region, and a day may have two reports.
    days = {("A", None): {-9: [2.0], -8: [4.0], -6: [0.0], -5: [3.0, 5.0], -1: [8.0]}, ("A", "P"): {-7: [1.0], -2: [6.0], -1: [None]}}
    rows = [(c, p, None, "cases", d, y) for (c, p), series in days.items() for d, ys in series.items() for y in ys]
    train = spark.createDataFrame(rows, "Country_Region string, Province_State string, County string, target_key string, day int, TargetValue double")
    horizons, want = [1, 3, 5], {}
    for series in days.values():
        for (o, first), (d, later) in product(series.items(), repeat=2):
            if d - o in horizons:
                want.setdefault(d - o, []).extend(b / max(a, 1.0) for a, b in product(first, later) if None not in (a, b))
    model = ratio_model(train, horizons)
    got = {r.h: r.ratios for r in model.collect()}
    assert got == {h: [sorted(v)[ceil(q * len(v)) - 1] for q in LEVELS] for h, v in want.items() if v}
    # The pairs are made above the window: no row is multiplied before it is shuffled.
    above, _, below = plan(model).partition("Window [")
    assert "Generate" in above and "Exchange" in below and "Generate" not in below
