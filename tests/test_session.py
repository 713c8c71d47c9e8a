"""Work folders in a local session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    from rulefold.session import reliable_checkpoint, shared_root, work_dir
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    first, second = shared_root(spark), shared_root(spark)
    assert first == second
    assert work_dir(spark, "job").startswith(first + "/job-")
    assert reliable_checkpoint(spark.range(10)).count() == 10
    print("ok")
    """
)


def test_local_session_without_checkpoint_setting(tmp):
    # An empty configuration folder: no defaults file names a checkpoint folder.
    conf_dir = os.path.join(tmp, "conf")
    os.makedirs(conf_dir)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300, cwd=tmp
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")


def test_command_line_runs_a_job_and_writes_it(tmp, data_dir, spark):
    out = os.path.join(tmp, "decisions")
    root = os.path.join(data_dir, "sf0.001")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "rulefold", "traffic.traffic_decision_job", "--root", root, "--out", out],
        env=env, capture_output=True, text=True, timeout=300, cwd=tmp,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    written = spark.read.parquet(out)
    assert written.columns == ["obs_id", "cid", "light", "style", "action"]
    assert written.count() == spark.read.parquet(os.path.join(root, "traffic_obs.parquet")).count()


def test_command_line_names_jobs_by_module_and_function():
    import pytest

    from rulefold.__main__ import resolve
    from rulefold.plans import traffic

    assert resolve("traffic.traffic_decision_job") is traffic.traffic_decision_job
    for bad in ("traffic", "traffic.no_such_job", "traffic._obs", "traffic.decide"):
        with pytest.raises(ValueError):
            resolve(bad)


def test_broadcast_only_after_rows_and_bytes_are_measured(spark):
    from rulefold.session import broadcast_if_bounded

    wide = spark.createDataFrame([("x" * 1000,)] * 10, "s string")
    assert broadcast_if_bounded(wide, max_rows=100, max_bytes=100_000) is not wide
    assert broadcast_if_bounded(wide, max_rows=100, max_bytes=5_000) is wide
    assert broadcast_if_bounded(wide, max_rows=5, max_bytes=100_000) is wide
    empty = spark.createDataFrame([], "s string")
    assert broadcast_if_bounded(empty) is not empty
