"""Streaming jobs: running counts in both modes, restarts, decisions and topic records."""

from __future__ import annotations

import pytest

from rulefold.plans.traffic import decisions
from rulefold.sources.tables import TOPIC_MESSAGES, TRAFFIC_OBS


def arrive(spark, folder, rows):
    """Add topic records to a recorded-topic folder as a new file."""
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def msg(offset, value, key=None, topic="chatter"):
    from datetime import datetime

    return (topic, 0, offset, key, value, datetime(2024, 3, 1))


def test_action_changes_are_published_once_over_batches_and_repeats(spark, tmp):
    import random
    from datetime import datetime, timedelta

    from rulefold.streaming.outbox import action_change_writer, read_outbox

    # Made-up observations of three sensors: late ones, copies, equal times and undecided lights.
    rng, t = random.Random(2), datetime(2024, 3, 1)
    rows = []
    for i in range(120):
        seen = t + timedelta(minutes=i + rng.choice([0, 0, 0, -3, -10]))
        rows.append((i, rng.choice([0, 3, None]), rng.choice(["green", "red", "yellow", "blue"]), None, seen, t + timedelta(minutes=i // 2), rng.choice(["a", "a", "B "])))
        if i % 9 == 0:
            rows.append(rows[-1])
    obs = spark.createDataFrame(rows, TRAFFIC_OBS).coalesce(1)
    found = []
    for name, sizes in (("whole", [len(rows)]), ("parts", [1, 40, 0, 61, len(rows)])):
        write, at = action_change_writer("actions", f"{tmp}/{name}/outbox", f"{tmp}/{name}/states"), 0
        for batch_id, size in enumerate(sizes):
            batch = spark.createDataFrame(rows[at : at + size], TRAFFIC_OBS)
            write(batch, batch_id)
            write(batch, batch_id)
            at += size
        found.append(sorted((r.key, r.value) for r in read_outbox(spark, f"{tmp}/{name}/outbox").collect()))
    last, want = {}, []
    for i, cid, light, _, seen, _, sensor in sorted(rows, key=lambda r: (r[5], r[0])):
        action = {"green": "proceed", "red": "stop", "yellow": None if cid is None else "stop" if cid else "accelerate"}.get(light)
        if action and (sensor not in last or seen > last[sensor][0]):
            if sensor not in last or last[sensor][1] != action:
                want.append((sensor, f"{action},{i}"))
            last[sensor] = seen, action
    assert found[0] == found[1] == sorted(want)


def test_a_batch_is_published_once(spark, tmp):
    from rulefold.streaming.outbox import publish_once, read_outbox

    records = spark.createDataFrame([("a", "1"), ("a", "1"), (None, "2")], "key string, value string")
    for batch_id in (0, 1, 1):
        publish_once(records, "t", batch_id, f"{tmp}/t")
    assert sorted(map(str, (tuple(r) for r in read_outbox(spark, f"{tmp}/t").collect()))) == sorted(str((*r, "t")) for r in [("a", "1"), ("a", "1"), (None, "2")] * 2)
