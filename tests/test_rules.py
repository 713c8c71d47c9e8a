"""The rule engine and the rule sets: decisions, firing order, arithmetic, guards and routing."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rulefold.operators import rulesets as rs
from rulefold.operators.rules import (
    Rule, apply_rules, explode_change_log, fire_totals, repeat_rules, select_groups, split_valid,
)
from rulefold.plans.traffic import decide

TRAFFIC = [
    # (cid, light, reported style, expected action, expected firing order)
    (0, "yellow", "sane", "accelerate", [rs.CITY_CRAZY, rs.YELLOW_CRAZY]),
    (1, "yellow", "crazy", "stop", [rs.CITY_SANE, rs.YELLOW_SANE]),
    (0, "green", "crazy", "proceed", [rs.GREEN, rs.CITY_CRAZY]),
    (1, "green", "sane", "proceed", [rs.GREEN, rs.CITY_SANE]),
    (0, "red", "crazy", "stop", [rs.RED, rs.CITY_CRAZY]),
    (1, "red", "sane", "stop", [rs.RED, rs.CITY_SANE]),
    (1, "blue", "sane", None, [rs.CITY_SANE]),
    (0, None, None, None, [rs.CITY_CRAZY]),
    (None, "yellow", "crazy", None, []),
    (7, " green", "CRAZY", None, [rs.CITY_SANE]),
    (3, "Yellow", "sane", None, [rs.CITY_SANE]),
]


@pytest.fixture()
def traffic(spark):
    rows = [(i, c, l, s) for i, (c, l, s, _, _) in enumerate(TRAFFIC)]
    return spark.createDataFrame(rows, "obs_id long, cid int, light string, style string")


def test_traffic_decisions_and_order(traffic):
    out = decide(traffic, trace="fired").orderBy("obs_id").collect()
    for row, (_, _, style, action, fired) in zip(out, TRAFFIC):
        assert row["action"] == action
        assert row["fired"] == fired
        assert row["style"] == style


def test_change_log_and_totals(spark, traffic):
    staged = traffic.drop("style").withColumns({"style": F.lit(None).cast("string"), "action": F.lit(None).cast("string")})
    logged = apply_rules(staged, rs.traffic_stages(derived_style="style"), change_log="log", trace="fired")
    facts = explode_change_log(logged, ["obs_id"], "log").where("obs_id = 0").orderBy("seq").collect()
    assert [(f.seq, f.rule, f.event, f.column_name, f.new_value) for f in facts] == [
        (1, rs.CITY_CRAZY, "insert", "style", "crazy"),
        (2, rs.YELLOW_CRAZY, "insert", "action", "accelerate"),
    ]
    totals = {r.rule: r.fired for r in fire_totals(logged, rs.TRAFFIC_RULE_NAMES).collect()}
    assert set(totals) == set(rs.TRAFFIC_RULE_NAMES)
    assert sum(totals.values()) == sum(len(t[4]) for t in TRAFFIC)
    assert totals[rs.YELLOW_CRAZY] == 1 and totals[rs.CITY_SANE] == 6


def test_action_column_constant_city(spark, traffic):
    out = traffic.withColumn("a", rs.decide_action("light", 0)).orderBy("obs_id").collect()
    assert [r.a for r in out[:4]] == ["accelerate", "accelerate", "proceed", "proceed"]


def test_rules_plan_has_no_shuffle_or_python(traffic):
    plan = decide(traffic, trace="fired")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


AGES = [3, 15, 18, 25, 60, -1, 4, 5, 17, 59, 74, 75, 55, None, 2147483640]


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([(i, a, "UNKNOWN") for i, a in enumerate(AGES)], "id long, age int, classification string")


def band4(a):
    if a is None:
        return "UNKNOWN"
    return "INFANT" if a < 5 else "CHILD" if a < 18 else "ADULT" if a < 60 else "SENIOR"


def band5(a):
    b = band4(a)
    return "SUPER SENIOR" if b == "SENIOR" and a >= 75 else b


def test_age_bands(people):
    out = apply_rules(people, rs.age_bands()).orderBy("id").collect()
    assert [r.classification for r in out] == [band4(a) for a in AGES]


def test_five_bands_and_groups_agree(people):
    five = apply_rules(people, rs.five_bands()).orderBy("id").collect()
    groups = apply_rules(people, select_groups(rs.age_bands() + rs.senior_relabel(), ["general", "senior"]))
    assert [r.classification for r in five] == [band5(a) for a in AGES]
    assert [r.classification for r in groups.orderBy("id").collect()] == [band5(a) for a in AGES]


def increments(a):
    if a is None:
        return None
    for low, add in ((18, 6), (60, 12), (0, 12)):
        if a >= low:
            a += add
    return a


def test_update_in_order(people):
    df = people.withColumn("age", F.col("age").cast("long"))
    out = apply_rules(df, rs.age_increment_stages()).orderBy("id").collect()
    assert [r.age for r in out] == [increments(a) for a in AGES]
    assert [r.age for r in out[:5]] == [15, 27, 36, 43, 90] and out[12].age == 85


def repeat(a, steps):
    fired = 0
    while a is not None and fired < steps:
        rule = next(((low, add) for low, add in ((18, 6), (60, 12), (0, 12)) if a >= low), None)
        if rule is None:
            break
        a += rule[1]
        fired += 1
    settled = a is None or a < 0
    return a, fired, settled


@pytest.mark.parametrize("steps", [0, 1, 3, 5])
def test_repeat_rules(people, steps):
    out = repeat_rules(people, rs.age_increment_step_rules(), {"age": F.col("age").cast("long")}, steps, prefix="out_")
    got = [(r.out_age, r.steps, r.converged) for r in out.orderBy("id").collect()]
    assert got == [repeat(a, steps) for a in AGES]
    if steps == 3:
        assert [g[0] for g in got[:5]] == [33, 39, 36, 43, 78]


def test_guard_fails_only_the_row(people):
    df = people.withColumns({"age_in": F.col("age"), "age": F.col("age").cast("long")})
    out = apply_rules(df, rs.age_increment_stages(), guards={"age": rs.int_range_guard}).orderBy("id").collect()
    last = out[-1]
    assert last.error == "Senior Rule" and last.age == 2147483640
    assert all(r.error is None for r in out[:-1])
    assert [r.age for r in out[:-1]] == [increments(a) for a in AGES[:-1]]
    with pytest.raises(Exception):
        apply_rules(df, rs.age_increment_stages(), guards={"age": rs.int_range_guard}, on_error="fail").collect()
    kept = apply_rules(df, rs.age_increment_stages(), guards={"age": rs.int_range_guard}, on_error="drop")
    assert kept.count() == len(AGES) - 1


def test_invalid_rule_named_before_any_job(people):
    with pytest.raises(ValueError, match="broken"):
        apply_rules(people, [Rule("broken", "no_such_column > 1", {"classification": "X"})])


def test_user_function_in_condition(spark, people):
    @pandas_udf("boolean")
    def is_even(a: pd.Series) -> pd.Series:
        return (a % 2 == 0).astype("boolean")

    out = apply_rules(people, [Rule("even", is_even("age"), {"classification": "EVEN"})]).orderBy("id").collect()
    assert [r.classification for r in out] == [
        "EVEN" if a is not None and a % 2 == 0 else "UNKNOWN" for a in AGES
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 120)), min_size=1, max_size=30))
def test_valid_plus_invalid_is_input(spark, ages):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id long, age int")
    valid, invalid = split_valid(df, "age >= 0")
    assert sorted(r.id for r in valid.collect() + invalid.collect()) == list(range(len(ages)))
    assert {r.id for r in valid.collect()} == {i for i, a in enumerate(ages) if a is not None and a >= 0}


def test_change_log_tells_inserts_from_updates(spark):
    df = spark.createDataFrame([(1, None, 30), (2, "OLD", 70)], "id int, label string, age int")
    rules = [Rule("band", F.col("age") >= 18, {"label": "ADULT"}), Rule("older", F.col("age") >= 60, {"age": F.col("age") + 1})]
    out = apply_rules(df, rules, change_log="change_log")
    facts = {
        (r.id, r.seq, r.rule, r.event, r.column_name, r.new_value)
        for r in explode_change_log(out, ["id"], "change_log").collect()
    }
    assert facts == {
        (1, 1, "band", "insert", "label", "ADULT"),
        (2, 1, "band", "update", "label", "ADULT"),
        (2, 2, "older", "update", "age", "71"),
    }
