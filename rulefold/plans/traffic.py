"""Jobs over traffic-light observations: chained decisions, traces, change logs, lookups and validation.

The decision rules are projections, so every job here is a scan plus fused
projections; the jobs that count are one partial/final aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators import rulesets as rs
from rulefold.operators.rules import TRACE_COL, Rule, apply_rules, explode_change_log, fire_totals, split_valid
from rulefold.operators.shape import flatten, lookup_with_default, pack
from rulefold.session import broadcast_if_bounded, reliable_checkpoint, work_dir
from rulefold.sources.sinks import ROUND_TRIP_OPTIONS, escape_null_marker, read_csv_round_trip, write_single_csv
from rulefold.sources.tables import CITIES, TRAFFIC_OBS, read_table, schema
from rulefold.streaming.topics import publish

UNKNOWN_CITY = "Unknown City"
CRAZY_CITY_NAME = "Port Valen"
DECISION_COLUMNS = ["obs_id", "cid", "light", "style", "action"]
DECISION_SCHEMA = schema("obs_id BIGINT, cid INT, light STRING, style STRING, action STRING")


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_obs", TRAFFIC_OBS)


def decide(df: DataFrame, light: str = "light", cid: str = "cid", **kw) -> DataFrame:
    """Add ``action`` by the two-stage traffic rules; the derived city style is dropped."""
    staged = df.withColumns({"city_style": F.lit(None).cast("string"), "action": F.lit(None).cast("string")})
    return apply_rules(staged, rs.traffic_stages(light, cid), **kw).drop("city_style")


def decisions(obs: DataFrame) -> DataFrame:
    """obs_id, cid, light, style (the sensor's report, never used to decide) and action."""
    flat = obs.select(
        "obs_id", "cid", F.col("traffic_light").alias("light"), F.col("driving_style").alias("style")
    )
    return decide(flat).select(*DECISION_COLUMNS)


def traffic_decision_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide the action for every observation by the chained rules."""
    return decisions(_obs(spark, root))


TRAFFIC_DECISION_SQL = """
SELECT obs_id, cid, traffic_light AS light, driving_style AS style,
       CASE WHEN traffic_light = 'green' THEN 'proceed'
            WHEN traffic_light = 'red' THEN 'stop'
            WHEN traffic_light = 'yellow' AND cid = 0 THEN 'accelerate'
            WHEN traffic_light = 'yellow' AND cid IS NOT NULL THEN 'stop' END AS action
FROM traffic_obs
"""


def traffic_action_column(spark: SparkSession, root: str, city: int = rs.CRAZY_CITY_ID) -> DataFrame:
    """Append the decision computed from the light column and a constant city argument."""
    obs = _obs(spark, root)
    return obs.withColumn("action", rs.decide_action("traffic_light", city))


TRAFFIC_ACTION_COLUMN_SQL = """
SELECT *, CASE WHEN traffic_light = 'green' THEN 'proceed' WHEN traffic_light = 'red' THEN 'stop'
               WHEN traffic_light = 'yellow' THEN 'accelerate' END AS action
FROM traffic_obs
"""


def traffic_action_default(spark: SparkSession, root: str, default: str = "unknown") -> DataFrame:
    """Exactly one action per observation: the decision, or ``default`` where no rule gave one."""
    d = decide(_obs(spark, root).select("obs_id", F.col("traffic_light").alias("light"), "cid"))
    return d.select("obs_id", F.col("light").alias("traffic_light"), F.coalesce("action", F.lit(default)).alias("action"))


TRAFFIC_ACTION_DEFAULT_SQL = """
SELECT obs_id, light AS traffic_light, coalesce(action, 'unknown') AS action
FROM (""" + TRAFFIC_DECISION_SQL + """)
"""


def traffic_rule_trace(spark: SparkSession, root: str) -> DataFrame:
    """Which decision rules fired per observation, in firing order, and how many."""
    d = decide(_obs(spark, root).select("obs_id", F.col("traffic_light").alias("light"), "cid"), trace=TRACE_COL)
    return d.select("obs_id", TRACE_COL, F.size(TRACE_COL).alias("n_fired"))


_TRACE_PARTS_SQL = """
SELECT obs_id,
       list_filter([CASE WHEN traffic_light = 'green' THEN 'traffic light green' END,
                    CASE WHEN traffic_light = 'red' THEN 'traffic light red' END,
                    CASE WHEN cid = 0 THEN 'city is crazy' END,
                    CASE WHEN cid <> 0 THEN 'city is not crazy' END,
                    CASE WHEN traffic_light = 'yellow' AND cid = 0 THEN 'traffic light yellow and driving crazy' END,
                    CASE WHEN traffic_light = 'yellow' AND cid <> 0 THEN 'traffic light yellow and driving sane' END],
                   lambda x: x IS NOT NULL) AS fired
FROM traffic_obs
"""
TRAFFIC_RULE_TRACE_SQL = f"SELECT obs_id, fired, len(fired)::INTEGER AS n_fired FROM ({_TRACE_PARTS_SQL})"


def traffic_rule_fire_totals(spark: SparkSession, root: str) -> DataFrame:
    """How many observations each of the six rules fired on, zero included."""
    d = decide(_obs(spark, root).select(F.col("traffic_light").alias("light"), "cid"), trace=TRACE_COL)
    return fire_totals(d, rs.TRAFFIC_RULE_NAMES)


TRAFFIC_RULE_FIRE_TOTALS_SQL = f"""
WITH names(rule) AS (VALUES ('traffic light green'), ('traffic light red'),
  ('traffic light yellow and driving crazy'), ('traffic light yellow and driving sane'),
  ('city is crazy'), ('city is not crazy')),
f AS (SELECT unnest(fired) AS rule FROM ({_TRACE_PARTS_SQL}))
SELECT names.rule, count(f.rule)::BIGINT AS fired FROM names LEFT JOIN f ON names.rule = f.rule GROUP BY names.rule
"""


def traffic_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The facts the rules insert per observation (derived style, then or before the action), in firing order."""
    obs = _obs(spark, root).select("obs_id", F.col("traffic_light").alias("light"), "cid")
    staged = obs.withColumns({"style": F.lit(None).cast("string"), "action": F.lit(None).cast("string")})
    d = apply_rules(staged, rs.traffic_stages("light", "cid", derived_style="style"), change_log="change_log")
    return explode_change_log(d, ["obs_id"], "change_log")


TRAFFIC_CHANGE_LOG_SQL = """
WITH f AS (
  SELECT obs_id, list_filter([
    CASE WHEN traffic_light = 'green' THEN {'rule': 'traffic light green', 'c': 'action', 'v': 'proceed'} END,
    CASE WHEN traffic_light = 'red' THEN {'rule': 'traffic light red', 'c': 'action', 'v': 'stop'} END,
    CASE WHEN cid = 0 THEN {'rule': 'city is crazy', 'c': 'style', 'v': 'crazy'} END,
    CASE WHEN cid <> 0 THEN {'rule': 'city is not crazy', 'c': 'style', 'v': 'sane'} END,
    CASE WHEN traffic_light = 'yellow' AND cid = 0
         THEN {'rule': 'traffic light yellow and driving crazy', 'c': 'action', 'v': 'accelerate'} END,
    CASE WHEN traffic_light = 'yellow' AND cid <> 0
         THEN {'rule': 'traffic light yellow and driving sane', 'c': 'action', 'v': 'stop'} END],
    lambda x: x IS NOT NULL) AS facts
  FROM traffic_obs),
u AS (SELECT obs_id, unnest(facts) AS fact, unnest(range(1, len(facts) + 1)) AS seq FROM f)
SELECT obs_id, seq::INTEGER AS seq, fact.rule AS rule, 'insert' AS event, fact.c AS column_name, fact.v AS new_value
FROM u
"""


def city_names(obs: DataFrame, cities: DataFrame, default: str = UNKNOWN_CITY) -> DataFrame:
    """Add ``city_name`` for each observation's cid, with ``default`` for NULL or unknown ids."""
    return lookup_with_default(obs, cities, "cid", "city_id", "city_name", default)


def traffic_city_lookup(spark: SparkSession, root: str, default: str = UNKNOWN_CITY) -> DataFrame:
    """Map each observation's city id to its name, with a catch-all for unknown ids."""
    obs = _obs(spark, root).select("obs_id", "cid")
    return city_names(obs, read_table(spark, root, "cities", CITIES), default).select("obs_id", "cid", "city_name")


TRAFFIC_CITY_LOOKUP_SQL = """
SELECT o.obs_id, o.cid, coalesce(c.city_name, 'Unknown City') AS city_name
FROM traffic_obs o LEFT JOIN cities c ON o.cid = c.city_id
"""


def decide_by_city_name(obs: DataFrame, city_name: Callable[[str], F.Column]) -> DataFrame:
    """Add ``style`` and ``action`` by rules that know a city only through ``city_name``.

    The caller's function takes the name of the city id column and returns the expression
    that looks its name up: a map, a Python function wrapped as a UDF, or a column joined before.
    """
    staged = obs.withColumns({"style": F.lit(None).cast("string"), "action": F.lit(None).cast("string")})
    crazy = city_name("cid") == CRAZY_CITY_NAME
    style = [Rule(f"city is {CRAZY_CITY_NAME}", crazy, {"style": "crazy"}), Rule(f"city is not {CRAZY_CITY_NAME}", ~crazy, {"style": "sane"})]
    light = F.col("traffic_light")
    action = [
        Rule("green", light == "green", {"action": "proceed"}),
        Rule("red", light == "red", {"action": "stop"}),
        Rule("yellow and crazy", (light == "yellow") & (F.col("style") == "crazy"), {"action": "accelerate"}),
        Rule("yellow and sane", (light == "yellow") & (F.col("style") == "sane"), {"action": "stop"}),
    ]
    return apply_rules(staged, [style, action])


def traffic_city_name_rules(spark: SparkSession, root: str) -> DataFrame:
    """Decide every observation by rules that call a function for the observation's city name."""
    named = city_names(_obs(spark, root), read_table(spark, root, "cities", CITIES))
    return decide_by_city_name(named, lambda cid: F.col("city_name")).select("obs_id", "city_name", "style", "action")


TRAFFIC_CITY_NAME_RULES_SQL = """
SELECT obs_id, city_name, CASE WHEN city_name = 'Port Valen' THEN 'crazy' ELSE 'sane' END AS style,
       CASE WHEN traffic_light = 'green' THEN 'proceed' WHEN traffic_light = 'red' THEN 'stop'
            WHEN traffic_light = 'yellow' AND city_name = 'Port Valen' THEN 'accelerate'
            WHEN traffic_light = 'yellow' THEN 'stop' END AS action
FROM (SELECT o.obs_id, o.traffic_light, coalesce(c.city_name, 'Unknown City') AS city_name
      FROM traffic_obs o LEFT JOIN cities c ON o.cid = c.city_id)
"""


def traffic_action_counts_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Decided actions counted per city name; NULL action is its own group."""
    d = decisions(_obs(spark, root))
    named = city_names(d.select("cid", "action"), read_table(spark, root, "cities", CITIES))
    return named.groupBy("city_name", "action").agg(F.count("*").alias("n"))


TRAFFIC_ACTION_COUNTS_BY_CITY_SQL = f"""
SELECT coalesce(c.city_name, 'Unknown City') AS city_name, d.action, count(*)::BIGINT AS n
FROM ({TRAFFIC_DECISION_SQL}) d LEFT JOIN cities c ON d.cid = c.city_id
GROUP BY 1, 2
"""

def traffic_style_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per city id: observations, those with a reported driving style, and those whose
    reported style contradicts the style the city rule derives.

    The decision never uses the sensor's reported style, so a high contradiction rate
    points at a miscalibrated sensor or a stale city table rather than at a changed
    decision. Reported styles are compared after trimming spaces and lower-casing;
    empty ones count as not reported. One partial/final aggregate per city id.
    """
    obs = _obs(spark, root).where(F.col("cid").isNotNull()).select(
        "cid", F.col("traffic_light").alias("light"), "driving_style"
    )
    staged = obs.withColumns({"city_style": F.lit(None).cast("string"), "action": F.lit(None).cast("string")})
    derived = apply_rules(staged, rs.traffic_stages("light", "cid"))
    reported = F.nullif(F.lower(F.trim("driving_style")), F.lit(""))
    contradicts = F.when(reported != F.col("city_style"), 1).otherwise(0)
    return derived.groupBy("cid", F.col("city_style").alias("derived_style")).agg(
        F.count("*").alias("n_obs"),
        F.count(reported).alias("n_reported"),
        F.sum(contradicts).cast("long").alias("n_contradict"),
    )


TRAFFIC_STYLE_MISMATCH_SQL = """
WITH o AS (
  SELECT cid, CASE WHEN cid = 0 THEN 'crazy' ELSE 'sane' END AS derived_style,
         nullif(lower(trim(driving_style)), '') AS reported
  FROM traffic_obs WHERE cid IS NOT NULL)
SELECT cid, derived_style, count(*) AS n_obs, count(reported) AS n_reported,
       sum(CASE WHEN reported <> derived_style THEN 1 ELSE 0 END)::BIGINT AS n_contradict
FROM o GROUP BY 1, 2
"""


def traffic_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per city id: observations, those ingested over an hour and over a day after they
    were seen, and the largest ingestion lag in seconds.

    The hourly action stream drops observations that arrive later than its lateness
    bound, so this report tells how much a given bound would lose per city. Exact
    repeats (same obs_id) are one observation: they are combined by obs_id before the
    shuffle, then counted per city with a partial and a final aggregate, so a city or
    a group of copies holding a third of all rows sends one row per task.
    """
    obs = _obs(spark, root).select(
        "obs_id", "cid",
        (F.unix_micros("ingested_at") - F.unix_micros("observed_at")).alias("lag_us"),
    ).dropDuplicates(["obs_id"])
    hour_us, day_us = 3_600_000_000, 86_400_000_000
    return obs.groupBy("cid").agg(
        F.count("*").alias("n_obs"),
        F.count(F.when(F.col("lag_us") > hour_us, 1)).alias("n_late_1h"),
        F.count(F.when(F.col("lag_us") > day_us, 1)).alias("n_late_1d"),
        (F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_s"),
    )


TRAFFIC_INGEST_LAG_SQL = """
WITH o AS (
  SELECT DISTINCT obs_id, cid, epoch_us(ingested_at) - epoch_us(observed_at) AS lag_us FROM traffic_obs)
SELECT cid, count(*) AS n_obs,
       count(*) FILTER (WHERE lag_us > 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE lag_us > 86400000000) AS n_late_1d,
       max(lag_us) / 1000000.0 AS max_lag_s
FROM o GROUP BY 1
"""


LATENESS_HOURS = (1, 6, 24, 72)


def traffic_hourly_late_drops(spark: SparkSession, root: str, bounds: Sequence[int] = LATENESS_HOURS) -> DataFrame:
    """What an hourly stream would drop as too late under several lateness bounds (in hours).

    Replays the stream's watermark in one scan. Observations arrive in one batch per hour of
    ingestion. A batch drops those whose hour of observation had ended by the latest
    observation of all earlier batches, less the bound; the first batch drops nothing. Rows
    are counted by hour of arrival and of observation first, so the running maximum
    sees one row for each hour of arrival. Returns a row for every bound: ``n_dropped``
    observations and the ``n_hours`` of observation that lose any.
    """
    hour = 3_600_000_000
    arrived, seen = (F.floor(F.unix_micros(c) / F.lit(hour)) for c in ("ingested_at", "observed_at"))
    hours = _obs(spark, root).groupBy(arrived.alias("arrived"), seen.alias("seen")).agg(F.count("*").alias("n"), F.max(F.unix_micros("observed_at")).alias("latest"))
    hours = reliable_checkpoint(hours)
    earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    batches = hours.groupBy("arrived").agg(F.max("latest").alias("latest")).select("arrived", F.max("latest").over(earlier).alias("before"))
    late = hours.join(broadcast_if_bounded(batches), "arrived").withColumn("behind", F.col("before") - (F.col("seen") + 1) * hour)
    dropped = {b: F.col("behind") >= b * hour for b in bounds}
    totals = late.agg(*[
        F.struct(
            F.lit(b).alias("bound_hours"), F.coalesce(F.sum(F.when(gone, F.col("n"))), F.lit(0)).alias("n_dropped"),
            F.count_distinct(F.when(gone, F.col("seen"))).alias("n_hours"),
        ).alias(f"b{b}") for b, gone in dropped.items()
    ])
    return totals.select(F.inline(F.array(*totals.columns)))


TRAFFIC_HOURLY_LATE_DROPS_SQL = """
WITH o AS (SELECT epoch_us(observed_at) AS seen, epoch_us(ingested_at) // 3600000000 AS batch FROM traffic_obs),
b AS (
  SELECT batch, max(max(seen)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM o GROUP BY batch),
late AS (SELECT seen // 3600000000 AS hour, latest - (seen // 3600000000 + 1) * 3600000000 AS behind FROM o JOIN b USING (batch))
SELECT bound_hours::INTEGER AS bound_hours, count(hour) AS n_dropped, count(DISTINCT hour) AS n_hours
FROM (SELECT unnest([1, 6, 24, 72]) AS bound_hours) LEFT JOIN late ON behind >= bound_hours * 3600000000 GROUP BY 1
"""


SILENCE_MICROS = 30 * 60 * 1_000_000


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """The periods of more than 30 minutes in which a sensor reported nothing, by time of observation.

    A silence lasts from one observation to the sensor's next, or is still open (NULL end) if
    its last observation is that much older than the newest of all. Two observations in the same
    half hour have no silence between them, so only the first and last of each half hour are
    compared, and a busy sensor sends few rows to the window.
    """
    slot = F.floor(F.unix_micros("observed_at") / F.lit(SILENCE_MICROS))
    slots = _obs(spark, root).groupBy("sensor_id", slot.alias("slot")).agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    slots = reliable_checkpoint(slots)
    newest = slots.agg(F.max("last")).first()[0]
    until = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("slot"))
    silences = slots.select("sensor_id", F.col("last").alias("silent_from"), until.alias("silent_until"))
    end = F.coalesce("silent_until", F.lit(newest).cast("timestamp"))
    return silences.where(F.unix_micros(end) - F.unix_micros("silent_from") > SILENCE_MICROS)


SENSOR_OUTAGES_SQL = """
WITH o AS (SELECT DISTINCT sensor_id, observed_at FROM traffic_obs),
s AS (
  SELECT sensor_id, observed_at AS silent_from, lead(observed_at) OVER (PARTITION BY sensor_id ORDER BY observed_at) AS silent_until FROM o)
SELECT * FROM s
WHERE coalesce(silent_until, (SELECT max(observed_at) FROM traffic_obs)) - silent_from > INTERVAL 30 MINUTE
"""

# ---------------------------------------------------------------- validation before the rules

KNOWN_LIGHTS = ["green", "red", "yellow"]


def quarantine_reason() -> F.Column:
    """Why an observation cannot be decided, first reason wins; NULL for a valid row."""
    light = F.col("traffic_light")
    return (
        F.when(light.isNull(), "missing light")
        .when(~light.isin(*KNOWN_LIGHTS), "unknown light")
        .when(F.col("cid").isNull(), "missing city")
    )


def route_observations(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid observations for the decision job, invalid ones with a reason)."""
    tagged = obs.withColumn("reason", quarantine_reason())
    valid, invalid = split_valid(tagged, F.col("reason").isNull())
    return valid.drop("reason"), invalid.select("obs_id", "traffic_light", "cid", "reason")


def traffic_quarantine_job(spark: SparkSession, root: str, quarantine: str, decided: str) -> DataFrame:
    """Write invalid observations to the quarantine table and decisions for the valid ones."""
    valid, invalid = route_observations(_obs(spark, root))
    invalid.write.mode("error").parquet(quarantine)
    decisions(valid).write.mode("error").parquet(decided)
    return spark.read.parquet(quarantine)


def traffic_quarantine_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job and return the quarantine table."""
    base = work_dir(spark, "traffic_quarantine")
    return traffic_quarantine_job(spark, root, f"{base}/quarantine", f"{base}/decisions")


TRAFFIC_QUARANTINE_INVALID_SQL = """
SELECT obs_id, traffic_light, cid,
       CASE WHEN traffic_light IS NULL THEN 'missing light'
            WHEN traffic_light NOT IN ('green', 'red', 'yellow') THEN 'unknown light'
            WHEN cid IS NULL THEN 'missing city' END AS reason
FROM traffic_obs
WHERE traffic_light IS NULL OR traffic_light NOT IN ('green', 'red', 'yellow') OR cid IS NULL
"""

# ---------------------------------------------------------------- nested records


def packed_traffic(obs: DataFrame) -> DataFrame:
    """obs_id plus records traffic(light, cid), style(style) and an empty response(action)."""
    return pack(
        obs,
        ["obs_id"],
        {
            "traffic": {"light": F.col("traffic_light"), "cid": F.col("cid").cast("int")},
            "style": {"style": F.col("driving_style")},
            "response": {"action": F.lit("")},
        },
    )


def traffic_struct_pack(spark: SparkSession, root: str) -> DataFrame:
    """Pack flat observation columns into nested records."""
    return packed_traffic(_obs(spark, root))


TRAFFIC_STRUCT_PACK_SQL = """
SELECT obs_id, {'light': traffic_light, 'cid': cid} AS traffic, {'style': driving_style} AS style,
       {'action': ''} AS response
FROM traffic_obs
"""


def traffic_struct_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Decide packed records and flatten them to cid, traffic_light, driving_style, response."""
    packed = packed_traffic(_obs(spark, root))
    decided = decide(packed, light="traffic.light", cid="traffic.cid")
    decided = decided.withColumn("response", F.col("response").withField("action", F.col("action")))
    return flatten(
        decided,
        {"cid": "traffic.cid", "traffic_light": "traffic.light", "driving_style": "style.style", "response": "response.action"},
    )


TRAFFIC_STRUCT_FLATTEN_SQL = (
    "SELECT cid, light AS traffic_light, style AS driving_style, action AS response FROM ("
    + TRAFFIC_DECISION_SQL
    + ")"
)

# ---------------------------------------------------------------- preview


def traffic_preview_limit(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` observations by time, then id: a repeatable extract (top-k, no full sort)."""
    return _obs(spark, root).orderBy("observed_at", "obs_id").limit(n)


TRAFFIC_PREVIEW_LIMIT_SQL = "SELECT * FROM traffic_obs ORDER BY observed_at, obs_id LIMIT 20"


def write_decisions_single_csv(obs: DataFrame, output: str) -> str:
    """Replace ``output`` with decisions in one CSV part file with a header; return the file.

    Values round-trip exactly: spaces are kept, ``''`` is written quoted and NULL as ``\\N``, which text of that form cannot be mistaken for.
    """
    return write_single_csv(escape_null_marker(decisions(obs)), output, **ROUND_TRIP_OPTIONS)


def traffic_decisions_single_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write decisions as one CSV file and return its rows read back with the same options."""
    output = work_dir(spark, "decisions_csv")
    write_decisions_single_csv(_obs(spark, root), output)
    return read_csv_round_trip(spark, output, DECISION_SCHEMA)


def decision_records(decided: DataFrame) -> DataFrame:
    """Decisions as string records: key ``obs_id``, value ``cid,light,style,action`` (NULL as empty)."""
    value = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("cid", "light", "style", "action")])
    return decided.select(F.col("obs_id").cast("string").alias("key"), value.alias("value"))


def decision_publish(spark: SparkSession, root: str, topic: str = "traffic-decisions") -> DataFrame:
    """Publish every decision to an outgoing topic and return the published records.

    Without a broker the topic is a recorded-topic folder under the shared work folder.
    """
    folder = work_dir(spark, "published")
    publish(decision_records(decisions(_obs(spark, root))), topic, folder=folder)
    return spark.read.parquet(folder).where(F.col("topic") == topic).select("key", "value")


DECISION_PUBLISH_SQL = f"""
SELECT obs_id::VARCHAR AS key,
       concat_ws(',', coalesce(cid::VARCHAR, ''), coalesce(light, ''), coalesce(style, ''), coalesce(action, '')) AS value
FROM ({TRAFFIC_DECISION_SQL})
"""
