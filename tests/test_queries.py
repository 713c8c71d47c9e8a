"""Each table query against its DuckDB statement of the result, on sf0.01 and on the odd tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rulefold.operators.joins import null_safe_join
from rulefold.plans import cases, forecast, loads, people, people_history, streams, topics, traffic

QUERIES = [
    (people.people_band_counts, people.PEOPLE_BAND_COUNTS_SQL),
    (people.people_band_job, people.PEOPLE_BAND_JOB_SQL),
    (people.person_five_bands, people.PERSON_FIVE_BANDS_SQL),
    (people.person_rule_groups, people.PERSON_RULE_GROUPS_SQL),
    (people.person_age_increments, people.PERSON_AGE_INCREMENTS_SQL),
    (people.person_age_rules_repeat, people.PERSON_AGE_RULES_REPEAT_SQL),
    (people.person_age_guard, people.PERSON_AGE_GUARD_SQL),
    (people.persons_conform, people.PERSONS_CONFORM_SQL),
    (people.persons_current_merge, people.PERSONS_CURRENT_MERGE_SQL),
    (people.persons_version_integrity, people.PERSONS_VERSION_INTEGRITY_SQL),
    (traffic.traffic_decision_job, traffic.TRAFFIC_DECISION_SQL),
    (traffic.traffic_action_column, traffic.TRAFFIC_ACTION_COLUMN_SQL),
    (traffic.traffic_action_default, traffic.TRAFFIC_ACTION_DEFAULT_SQL),
    (traffic.traffic_rule_trace, traffic.TRAFFIC_RULE_TRACE_SQL),
    (traffic.traffic_rule_fire_totals, traffic.TRAFFIC_RULE_FIRE_TOTALS_SQL),
    (traffic.traffic_change_log, traffic.TRAFFIC_CHANGE_LOG_SQL),
    (people.person_band_changes, people.PERSON_BAND_CHANGES_SQL),
    (cases.case_incidence_7day, cases.CASE_INCIDENCE_7DAY_SQL),
    (traffic.traffic_city_name_rules, traffic.TRAFFIC_CITY_NAME_RULES_SQL),
    (traffic.traffic_city_lookup, traffic.TRAFFIC_CITY_LOOKUP_SQL),
    (traffic.traffic_action_counts_by_city, traffic.TRAFFIC_ACTION_COUNTS_BY_CITY_SQL),
    (traffic.traffic_style_mismatch, traffic.TRAFFIC_STYLE_MISMATCH_SQL),
    (traffic.traffic_ingest_lag, traffic.TRAFFIC_INGEST_LAG_SQL),
    (traffic.sensor_outages, traffic.SENSOR_OUTAGES_SQL),
    (traffic.traffic_hourly_late_drops, traffic.TRAFFIC_HOURLY_LATE_DROPS_SQL),
    (people.people_master_job, people.PEOPLE_MASTER_JOB_SQL),
    (people_history.people_history_merge, people_history.PEOPLE_HISTORY_MERGE_SQL),
    (people_history.people_erase_job, people_history.PEOPLE_ERASE_JOB_SQL),
    (people.person_ruleset_impact, people.PERSON_RULESET_IMPACT_SQL),
    (cases.case_national_curve, cases.CASE_NATIONAL_CURVE_SQL),
    (loads.trailer_table_daily_load, loads.TRAILER_TABLE_DAILY_LOAD_SQL),
    (streams.topic_archive_stream, streams.TOPIC_ARCHIVE_SQL),
    (streams.sensor_action_publish_stream, streams.SENSOR_ACTION_PUBLISH_SQL),
    (traffic.traffic_quarantine_invalid, traffic.TRAFFIC_QUARANTINE_INVALID_SQL),
    (traffic.traffic_struct_pack, traffic.TRAFFIC_STRUCT_PACK_SQL),
    (traffic.traffic_struct_flatten, traffic.TRAFFIC_STRUCT_FLATTEN_SQL),
    (traffic.traffic_decisions_single_csv, traffic.TRAFFIC_DECISION_SQL),
    (traffic.decision_publish, traffic.DECISION_PUBLISH_SQL),
    (cases.case_reports_count, cases.CASE_REPORTS_COUNT_SQL),
    (cases.case_reports_filter_ignore_case, cases.CASE_REPORTS_FILTER_IGNORE_CASE_SQL),
    (cases.case_reports_describe, cases.CASE_REPORTS_DESCRIBE_SQL),
    (cases.case_value_sum_by_country, cases.CASE_VALUE_SUM_BY_COUNTRY_SQL),
    (cases.case_reports_latest, cases.CASE_REPORTS_LATEST_SQL),
    (cases.case_report_corrections, cases.CASE_REPORT_CORRECTIONS_SQL),
    (cases.case_weekly_totals, cases.CASE_WEEKLY_TOTALS_SQL),
    (cases.case_day_dense_rank, cases.CASE_DAY_DENSE_RANK_SQL),
    (cases.case_india_export_job, cases.CASE_INDIA_EXPORT_JOB_SQL),
    (loads.load_rank_in_bucket, loads.LOAD_RANK_IN_BUCKET_SQL),
    (loads.trailer_fill_by_dc, loads.TRAILER_FILL_BY_DC_SQL),
    (loads.trailer_fill_by_carrier, loads.TRAILER_FILL_BY_CARRIER_SQL),
    (topics.topic_duplicate_deliveries, topics.TOPIC_DUPLICATE_DELIVERIES_SQL),
    (topics.topic_offset_progress, topics.TOPIC_OFFSET_PROGRESS_SQL),
    (topics.topic_timestamp_disorder, topics.TOPIC_TIMESTAMP_DISORDER_SQL),
    (topics.chatter_tokens, topics.CHATTER_TOKENS_SQL),
    (topics.chatter_word_count_export, topics.CHATTER_WORD_COUNT_SQL),
    (topics.top_words, topics.TOP_WORDS_SQL),
    (topics.documents_word_count, topics.DOCUMENTS_WORD_COUNT_SQL),
    (topics.people_updates_band, topics.PEOPLE_UPDATES_BAND_SQL),
    (streams.stream_word_count_complete, topics.CHATTER_WORD_COUNT_SQL),
    (streams.stream_word_count_update, topics.CHATTER_WORD_COUNT_SQL),
    (streams.topic_consume_render, streams.TOPIC_CONSUME_RENDER_SQL),
    (streams.traffic_topic_decisions, streams.TRAFFIC_TOPIC_DECISIONS_SQL),
    (streams.people_updates_upsert_stream, streams.PEOPLE_UPDATES_UPSERT_STREAM_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return root, con


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, tables, query, sql):
    root, con = tables
    got = _rows(query(spark, root).collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_approximate_queries_within_bounds(spark, tables):
    root, con = tables
    exact_words = con.execute(f"SELECT count(*) FROM ({topics.CHATTER_WORD_COUNT_SQL})").fetchall()[0][0]
    est = topics.chatter_distinct_words_approx(spark, root).first()[0]
    assert abs(est - exact_words) <= 0.05 * exact_words
    exact = {r[0]: (r[1], r[2]) for r in con.execute(topics.SENSOR_ROWS_BY_CITY_SQL).fetchall()}
    for r in topics.sensor_distinct_by_city_approx(spark, root).collect():
        n_rows, n_sensors = exact[r.cid]
        assert r.n_rows == n_rows and abs(r.n_sensors - n_sensors) <= 0.05 * n_sensors
    values = {}
    for t, v in con.execute("SELECT Target, TargetValue FROM case_reports WHERE TargetValue IS NOT NULL").fetchall():
        values.setdefault(t, []).append(v)
    for r in cases.case_value_quantiles_approx(spark, root).collect():
        vs = sorted(values[r.target])
        n = len(vs)
        assert r.n == n
        lo, hi = sum(1 for x in vs if x < r.value), sum(1 for x in vs if x <= r.value)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1


def test_forecast_beats_last_value(spark, data_dir):
    from rulefold.sources.tables import CASE_REPORTS, read_table

    root = os.path.join(data_dir, "sf0.01")
    pred = forecast.case_forecast_learned(spark, root)
    rows = forecast.with_day(forecast.deduplicated(read_table(spark, root, "case_reports", CASE_REPORTS)), forecast.CUTOFF)
    test = rows.where("day >= 0")
    assert pred.count() == 3 * test.count()
    last = forecast.latest_per_key(
        rows.where("day < 0 AND TargetValue IS NOT NULL").select(*forecast.REGION, "day", F.col("TargetValue").alias("b")),
        forecast.REGION, ["day"],
    ).drop("day")
    scored = null_safe_join(
        test.where("TargetValue IS NOT NULL").select("Id", "Weight", "TargetValue", *forecast.REGION), last, forecast.REGION, how="left"
    ).join(pred, "Id")

    def pinball(p):
        y, q = F.col("TargetValue"), F.col("q")
        return F.when(y >= p, q * (y - p)).otherwise((1 - q) * (p - y))

    r = scored.agg(
        (F.sum(F.col("Weight") * pinball(F.col("prediction"))) / F.sum("Weight")).alias("model"),
        (F.sum(F.col("Weight") * pinball(F.coalesce(F.col("b"), F.lit(0.0)))) / F.sum("Weight")).alias("base"),
    ).first()
    assert r.model <= r.base
    crossing = pred.groupBy("Id").agg(F.sort_array(F.collect_list(F.struct("q", "prediction"))).alias("s")).where(
        "s[0].prediction > s[1].prediction OR s[1].prediction > s[2].prediction OR s[0].prediction < 0"
    )
    assert crossing.count() == 0


def test_version_integrity_counts_each_kind_of_break(spark, tmp):
    from datetime import datetime

    from rulefold.sources.tables import PERSONS

    d = lambda day: datetime(2021, 1, day)
    rows = [
        # person 1: a proper chain, its middle version delivered twice
        (1, None, 1, None, d(1), d(5), "a.csv"),
        (1, None, 1, None, d(5), d(9), "a.csv"),
        (1, None, 1, None, d(5), d(9), "a.csv"),
        (1, None, 1, None, d(9), None, "b.csv"),
        # person 2: an old version left open
        (2, None, 1, None, d(1), None, "a.csv"),
        (2, None, 1, None, d(3), None, "b.csv"),
        # person 3: the newest version closed
        (3, None, 1, None, d(2), d(4), "b.csv"),
        # person 4: an end before its start that points at no version
        (4, None, 1, None, d(6), d(2), "a.csv"),
        (4, None, 1, None, d(8), None, "a.csv"),
    ]
    spark.createDataFrame(rows, PERSONS).write.parquet(f"{tmp}/persons.parquet")
    got = {r.source_file: tuple(r)[1:] for r in people.persons_version_integrity(spark, tmp).collect()}
    # versions, open, open not newest, newest closed, end not after start, end starts nothing
    assert got == {"a.csv": (5, 2, 1, 0, 1, 1), "b.csv": (3, 2, 0, 1, 0, 1)}


def test_master_takes_the_latest_record_of_either_side(spark, tmp):
    from datetime import datetime

    from rulefold.sources.tables import PERSONS, TOPIC_MESSAGES

    d = lambda day: datetime(2024, 3, day)
    update = lambda offset, key, age, day, name="new", partition=0: ("people-updates", partition, offset, key, f'{{"name": "{name}", "age": {age}}}', d(day))
    # Made-up people; each comment says what should win.
    persons = [
        (1, "old", 3, None, d(1), d(5), "a"), (1, "kept", 30, None, d(5), None, "b"),  # the version: the update is as old
        (2, "old", None, "OWN", d(1), None, "a"), (2, "old", None, "OWN", d(1), None, "a"),  # the version, with its own label
        (3, "old", 70, None, d(1), None, "a"),  # the update at the later offset
    ]
    messages = [
        update(0, "1", 9, 5), update(1, "2", "null", 9), update(2, "3", 4, 7), update(3, "3", 5, 7, "last"), update(3, "3", 5, 7, "last"), update(9, "3", 1, 6),
        update(4, "4", 60, 1), update(5, "x4", 60, 1), update(6, None, 60, 1), update(7, "9223372036854775808", 60, 1), update(8, "5", 12, 2, partition=1), update(8, "5", 11, 2),
    ]
    spark.createDataFrame(persons, PERSONS).write.parquet(f"{tmp}/persons.parquet")
    spark.createDataFrame(messages, TOPIC_MESSAGES).write.parquet(f"{tmp}/topic_messages.parquet")
    assert sorted(map(tuple, people.people_master_job(spark, tmp).collect())) == [
        (1, "kept", 30, "ADULT", d(5), False), (2, "old", None, "OWN", d(1), False), (3, "last", 5, "CHILD", d(7), True),
        (4, "new", 60, "SENIOR", d(1), True), (5, "new", 12, "CHILD", d(2), True),
    ]
