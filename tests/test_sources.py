"""The CSV reader's three schema modes and malformed-row handling, and the line stream source."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rulefold.sources.csv import read_csv
from rulefold.streaming.lines import read_line_stream

# Made-up people rows for the test; two records are malformed (an extra field, a non-integer age).
PEOPLE_CSV = "name,age,classification\nann,4,UNKNOWN\nbo,17,UNKNOWN,extra\ncy,sixty,UNKNOWN\ndee,61,\n"


def _write(root: str, name: str, text: str) -> str:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_all_strings(spark, tmp):
    path = _write(tmp, "people.csv", PEOPLE_CSV)
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    assert df.count() == 4


def test_csv_inferred_types(spark, tmp):
    path = _write(tmp, "people.csv", "name,age\nann,4\nbo,17\n")
    df = read_csv(spark, path, infer_schema=True)
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields) == {"name": "string", "age": "int"}


def test_csv_drop_malformed_same_rows_for_count_and_read(spark, tmp):
    path = _write(tmp, "people.csv", PEOPLE_CSV)
    df = read_csv(spark, path, schema="name STRING, age INT, classification STRING", drop_malformed=True)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("ann", 4, "UNKNOWN"), ("dee", 61, None)]
    assert df.count() == 2
    assert df.select("name").count() == 2


def test_csv_headerless_generated_names(spark, tmp):
    _write(tmp, "parts/part-0.csv", "1,a\n2,b\n")
    _write(tmp, "parts/part-1.csv", "3,c\n")
    df = read_csv(spark, os.path.join(tmp, "parts"), header=False)
    assert df.columns == ["_c0", "_c1"]
    assert sorted(r._c0 for r in df.collect()) == ["1", "2", "3"]


def test_line_stream_needs_one_source(spark):
    with pytest.raises(ValueError):
        read_line_stream(spark)
    with pytest.raises(ValueError):
        read_line_stream(spark, "/some/folder", host="localhost", port=9999)


def test_csv_quoted_fields_and_mean_age(spark, tmp):
    # Made-up people rows: quoted names holding the separator, one short row and one bad age.
    text = (
        'firstName,lastName,country,age\n'
        '"Ann","Lee, Jr.","UK",20\n'
        '"Bo","Diaz","ES",31\n'
        '"Cy","O\'Neil","IE",19\n'
        '"Di","Fox","US"\n'
        '"Ed","Gray","US",abc\n'
        '"Flo","Hart, Sr.","CA",22\n'
    )
    path = _write(tmp, "people-example.csv", text)
    schema = "firstName STRING, lastName STRING, country STRING, age INT"
    df = read_csv(spark, path, schema=schema, drop_malformed=True)
    assert sorted(r.lastName for r in df.collect()) == ["Diaz", "Hart, Sr.", "Lee, Jr.", "O'Neil"]
    assert df.agg(F.round(F.avg("age"), 2)).first()[0] == 23.0
    assert df.count() == 4
