"""Deliveries into partitioned tables: late rows, repeated batches and interrupted ones."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from rulefold.plans import loads
from rulefold.sources.tables import TRAILER_LOADS


def _load(load_id: int, day: int, closed: int) -> tuple:
    return (load_id, 1, "T1", None, 5, None, datetime(2021, 5, closed, 3), date(2021, 5, day))


def _files(table: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_deliveries_add_late_loads_and_nothing_twice(spark, tmp):
    table = f"{tmp}/table"
    first = spark.createDataFrame([_load(1, 1, 1), _load(2, 1, 1), _load(2, 1, 1)], TRAILER_LOADS)
    second = spark.createDataFrame([_load(3, 1, 2), _load(4, 2, 2)], TRAILER_LOADS)
    loads.deliver_loads(spark, table, first, date(2021, 5, 1))
    before = _files(table)
    loads.deliver_loads(spark, table, second, date(2021, 5, 2))
    after = _files(table)
    assert before.items() <= after.items()
    want = [(date(2021, 5, 1), date(2021, 5, 1), 2, 2), (date(2021, 5, 2), date(2021, 5, 1), 1, 3), (date(2021, 5, 2), date(2021, 5, 2), 1, 1)]
    for batch, day in ((first, 1), (second, 2), (second.limit(0), 3)):
        loads.deliver_loads(spark, table, batch, date(2021, 5, day))
        assert _files(table) == after
        assert sorted(map(tuple, loads.delivery_report(spark, table).collect())) == want
    stored = loads.read_delivered_loads(spark, table).drop("delivered_on").select(TRAILER_LOADS.names)
    assert sorted(map(str, stored.collect())) == sorted(map(str, first.distinct().union(second).collect()))


def test_an_interrupted_delivery_is_completed(spark, tmp):
    table = f"{tmp}/table"
    batch = spark.createDataFrame([_load(i, 1 + i % 2, 3) for i in range(6)], TRAILER_LOADS)
    loads.deliver_loads(spark, table, batch.where("load_id < 3"), date(2021, 5, 3))
    loads.deliver_loads(spark, table, batch, date(2021, 5, 3))
    assert loads.read_delivered_loads(spark, table).groupBy().agg(F.count("*"), F.count_distinct("load_id")).first() == (6, 6)
    assert {r.n_new for r in loads.delivery_report(spark, table).collect()} == {3}
