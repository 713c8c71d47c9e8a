"""Splitting rules: lines, word tokens, literal separators, strict integers and fixed-width slices."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulefold.functions.text import line_tokens, slice_fixed, split_fields, strict_int, text_tokens


def java_split(s: str, pattern: str) -> list[str]:
    """Python model of Java's String.split: trailing empty strings removed, '' gives ['']."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    return [r[0] for r in df.select(line_tokens("s")).collect()]


def test_word_count_sample(spark):
    # Two lines shaped like the sample text of the word count job.
    text = "hello you, how are you\nthis is a test"
    df = spark.createDataFrame([(text,)], "t string")
    toks = df.select(F.explode(text_tokens("t"))).collect()
    words = [r[0] for r in toks]
    assert len(words) == 10 and words.count("you") == 2 and words.count("") == 1


def test_empty_and_separator_only_lines(spark):
    assert tokens_of(spark, ["", "!!!", ",a", "a,,b", "é a", "ab!"]) == [
        [""], [], ["", "a"], ["a", "", "b"], ["", "", "a"], ["ab"],
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab _,.!é\t1", max_size=12), min_size=1, max_size=8))
def test_tokens_match_java_split(spark, lines):
    expected = [java_split(s, r"[^A-Za-z0-9_]") for s in lines]
    assert tokens_of(spark, lines) == expected


SEPARATORS = [",", "|", "\t", ".", "$", "*", "\\", "^", "[", "x", "::", "]"]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text(alphabet="ab |,.$*\\^[x:]\t", max_size=10), min_size=1, max_size=6),
    st.sampled_from(SEPARATORS),
    st.booleans(),
)
def test_split_fields_match_java_split(spark, lines, sep, per_row):
    df = spark.createDataFrame([(s, sep) for s in lines], "s string, sep string")
    fields = split_fields("s", F.col("sep") if per_row else sep)
    got = [r[0] for r in df.select(fields).collect()]
    assert got == [java_split(s, re.escape(sep)) for s in lines]


def test_strict_int(spark):
    vals = ["12", "-3", "+4", "12.7", "n/a", "", " 5", "99999999999", None, "007"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(strict_int("s")).collect()] == [12, -3, 4, None, None, None, None, None, None, 7]


def test_fixed_slices(spark):
    line = "12345Main Street  Ward"
    df = spark.createDataFrame([(line,), ("12",)], "s string")
    got = df.select(slice_fixed("s", 1, 5), slice_fixed("s", 6, 13), slice_fixed("s", 19, 30), slice_fixed("s", 49, 5)).collect()
    assert tuple(got[0]) == ("12345", "Main Street", "Ward", None)
    assert tuple(got[1]) == ("12", None, None, None)


def test_person_update_binds_json_fields_by_name(spark):
    from rulefold.plans.topics import parse_person_update

    # Made-up update messages: repeated and mixed-case keys, wrong types, broken JSON.
    cases = [
        ('{"name": "ann", "age": 41}', ("ann", 41)),
        ('{"age":1,"age":2,"name":"a"}', ("a", 1)),
        ('{"Age":3,"NAME":"b"}', ("b", 3)),
        ('{"name": {"x":1}, "age": 7.0}', (None, None)),
        ('{"name": "c", "age": "12"}', ("c", None)),
        ('{"age": 3000000000}', (None, None)),
        ("[1,2]", (None, None)),
        ("{bad", (None, None)),
        (None, (None, None)),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = [tuple(r.p) for r in df.select("i", parse_person_update(F.col("v")).alias("p")).orderBy("i").collect()]
    assert got == [want for _, want in cases]
