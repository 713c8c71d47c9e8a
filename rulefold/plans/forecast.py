"""Quantile forecasts of daily case values for the days after a cutoff.

Model: each region's last known daily value, scaled by growth ratios learned from
the training period. For every training day ``o`` before the cutoff and every horizon
``h`` that the rows to score need, the ratio ``y[o+h] / max(y[o], 1)`` is one
sample; the 5th, 50th and 95th percentiles of the samples per target and horizon
are the model. A forecast ``h`` days after a region's last training value is
``max(0, max(last, 1) * ratio_q(h))``, so the three quantiles never cross.

Everything is windows, equi-joins and mergeable aggregates: a window over each region's
days pairs every day with those a horizon later, so a row crosses the network once,
however many horizons there are. The ratio quantiles are ``percentile_approx``
sketches merged across tasks, and the model table (targets x horizons) is tiny.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators.joins import null_safe_join
from rulefold.operators.merge import latest_per_key
from rulefold.session import broadcast_if_bounded, reliable_checkpoint, stored_columns
from rulefold.sources.tables import CASE_REPORTS, read_table

REGION = ["Country_Region", "Province_State", "County", "target_key"]
LEVELS = [0.05, 0.5, 0.95]
CUTOFF = datetime(2020, 5, 28, tzinfo=timezone.utc)


def deduplicated(cases: DataFrame) -> DataFrame:
    """Latest report per region, day and target, with targets compared ignoring case."""
    keyed = cases.withColumn("target_key", F.lower("Target"))
    return latest_per_key(keyed, ["Country_Region", "Province_State", "County", "Date", "target_key"], ["Id"])


def with_day(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``day``: whole days from the cutoff (negative before it), independent of the session time zone."""
    seconds = F.unix_seconds(F.col("Date")) - F.lit(int(cutoff.timestamp()))
    return df.withColumn("day", F.floor(seconds / F.lit(86400)).cast("int"))


def ratio_model(train: DataFrame, horizons: list[int]) -> DataFrame:
    """Percentiles of ``y[o+h] / max(y[o], 1)`` per target and horizon, from every training day."""
    known = train.where(F.col("TargetValue").isNotNull()).select(*REGION, "day", F.col("TargetValue").alias("y"))
    ahead = Window.partitionBy(*REGION).orderBy("day").rangeBetween(min(horizons), max(horizons))
    origins = known.select("target_key", F.col("day").alias("o"), F.greatest("y", F.lit(1.0)).alias("y0"), F.collect_list(F.struct("day", "y")).over(ahead).alias("later"))
    pairs = origins.select("target_key", "o", "y0", F.inline("later").alias("day", "y1"))
    ratios = pairs.select("target_key", (F.col("day") - F.col("o")).alias("h"), (F.col("y1") / F.col("y0")).alias("r")).where(F.col("h").isin(horizons))
    return ratios.groupBy("target_key", "h").agg(F.percentile_approx("r", LEVELS, 10_000).alias("ratios"))


def forecast(cases: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Three quantile forecasts (Id, q, prediction) for every report on or after ``cutoff``."""
    # The deduplicated rows feed the model, the last values and the rows to score:
    # written once, they are not deduplicated three times.
    needed = cases.select("Id", "Country_Region", "Province_State", "County", "Date", "Target", "TargetValue")
    rows = stored_columns(with_day(deduplicated(needed), cutoff).select("Id", *REGION, "day", "TargetValue"))
    train, test = rows.where(F.col("day") < 0), rows.where(F.col("day") >= 0)
    last = latest_per_key(
        train.where(F.col("TargetValue").isNotNull()).select(*REGION, "day", F.col("TargetValue").alias("last")),
        REGION, ["day"],
    ).withColumnRenamed("day", "last_day")
    joined = null_safe_join(test.select("Id", *REGION, "day"), last, REGION, how="left")
    joined = stored_columns(joined.select(
        "Id", "target_key", (F.col("day") - F.coalesce("last_day", F.lit(-1))).alias("h"),
        F.greatest(F.coalesce(F.col("last"), F.lit(0.0)), F.lit(1.0)).alias("level"),
    ))
    # Days between reports: a few dozen different numbers, whatever the number of regions.
    horizons = sorted(r["h"] for r in joined.select("h").distinct().collect())
    if not horizons:
        return joined.select("Id", F.lit(0.0).alias("q"), F.lit(0.0).alias("prediction"))
    # One row per target and horizon: written once, then counted and broadcast.
    model = broadcast_if_bounded(reliable_checkpoint(ratio_model(train, horizons)))
    scored = joined.join(model, ["target_key", "h"], "left")
    qs = F.array(*[F.lit(q) for q in LEVELS])
    preds = F.transform(
        qs, lambda q, i: F.struct(q.alias("q"), F.greatest(F.coalesce(F.col("level") * F.col("ratios")[i], F.col("level")), F.lit(0.0)).alias("prediction"))
    )
    return scored.select("Id", F.inline(preds))


def case_forecast_learned(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the final two weeks of every region's daily values as three quantiles."""
    return forecast(read_table(spark, root, "case_reports", CASE_REPORTS))
