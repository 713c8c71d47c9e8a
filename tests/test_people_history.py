"""Histories merged in any order, and erasure that rewrites only the files it must."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import permutations

from rulefold.operators import rulesets as rs
from rulefold.plans import people, people_history
from rulefold.sources.tables import PERSONS, TOPIC_MESSAGES


def _at(day: int) -> datetime:
    return datetime(2024, 1, day)


def _version(person: int, name: str | None, age: int | None, day: int) -> tuple:
    return (person, name, age, "UNKNOWN", _at(day), None, "f1")


def _message(key: str | None, value: str | None, day: int, offset: int = 0) -> tuple:
    return ("people-updates", 0, offset, key, value, _at(day))


def test_history_is_the_same_in_every_order_of_arrival(spark, tmp):
    """The rows are made up: the update of day 4 repeats day 2 until that of day 3 arrives."""
    feed = spark.createDataFrame([_version(1, "Ada", 30, 1)], PERSONS)
    updates = [_message("1", f'{{"name": "Ada", "age": {age}}}', day, day) for age, day in ((31, 2), (32, 3), (31, 4))]
    batches = [people.person_candidates(feed, spark.createDataFrame([], TOPIC_MESSAGES))]
    batches += [people.person_candidates(feed.limit(0), spark.createDataFrame([u], TOPIC_MESSAGES)) for u in updates]
    want = [(30, _at(1), _at(2), False), (31, _at(2), _at(3), True), (32, _at(3), _at(4), True), (31, _at(4), None, True)]
    for n, order in enumerate([*permutations(range(4))][::7]):
        for i in (*order, order[0]):
            got = people_history.merge_history(spark, f"{tmp}/{n}", batches[i])
        assert sorted(got.select("age", "row_start_dt", "row_end_dt", "from_topic").collect(), key=lambda r: r[1]) == want


def _stamps(table: str) -> dict[str, int]:
    return {f: os.stat(f"{table}/{f}").st_mtime_ns for f in os.listdir(table) if f.endswith(".parquet")}


def test_erasure_rewrites_only_files_that_hold_the_people(spark, tmp):
    table = f"{tmp}/people"
    for rows in ([_version(1, "a", 1, 1), _version(1, "b", 2, 9), _version(2, None, None, 1)], [_version(3, "c", 3, 1)] * 2, [_version(-4, "d", 4, 1), _version(5, "e", 5, 1)]):
        spark.createDataFrame(rows, PERSONS).coalesce(1).write.mode("append").parquet(table)
    before = _stamps(table)
    # Not requests: a key with a sign or zeros too many, no key, an empty value.
    others = [_message("+5", None, 9), _message("05", None, 9), _message(None, None, 9), _message("5", "", 9), _message("-4", "{}", 9)]
    requests = spark.createDataFrame([_message("1", None, 5), _message("1", None, 2), _message("3", None, 5), *others], TOPIC_MESSAGES)
    assert people_history.erase_people(spark, table, requests) == 2
    after = _stamps(table)
    assert set(after) == set(before) and sum(after[f] == before[f] for f in after) == 1
    assert sorted(r.name or "" for r in spark.read.parquet(table).collect()) == ["", "b", "d", "e"]
    assert not [f for f in os.listdir(table) if f.startswith("_rewrite")]
    assert people_history.erase_people(spark, table, requests) == 0 and _stamps(table) == after


def test_rule_sets_are_compared_from_the_stored_row(spark, tmp):
    rows = [_version(1, "a", 80, 1), _version(1, "a", 80, 1), _version(1, "a", 81, 2), _version(2, "b", None, 1), _version(3, "c", 61, 1)]
    pairs = people.compare_rule_sets(spark.createDataFrame(rows, PERSONS), rs.age_bands(), rs.five_bands(), f"{tmp}/out")
    assert set(map(tuple, pairs.collect())) == {("SENIOR", "SUPER SENIOR", 2, 1), ("UNKNOWN", "UNKNOWN", 1, 1), ("SENIOR", "SENIOR", 1, 1)}
    changed = spark.read.parquet(f"{tmp}/out/changed").select("age", "classification", "old_label", "new_label").collect()
    assert sorted(map(tuple, changed)) == [(80, "UNKNOWN", "SENIOR", "SUPER SENIOR"), (81, "UNKNOWN", "SENIOR", "SUPER SENIOR")]
