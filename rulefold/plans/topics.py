"""Jobs over topic records and documents: delivery metrics, tokens, word counts and JSON updates.

Topic records carry Kafka's coordinates (topic, partition, offset). The table is
what a consumer wrote down; the same functions apply to a live Kafka frame after
:func:`rulefold.streaming.topics.as_topic_records` renames its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators import rulesets as rs
from rulefold.operators.analytics import approx_distinct, tokens, word_count, words
from rulefold.operators.rules import apply_rules
from rulefold.session import spread_for_cpu_work, work_dir
from rulefold.sources.sinks import ROUND_TRIP_OPTIONS, read_csv_round_trip, write_single_csv
from rulefold.sources.tables import DOCUMENTS, TOPIC_MESSAGES, TRAFFIC_OBS, read_table, schema

CHATTER = "chatter"
PEOPLE_UPDATES = "people-updates"
TRAFFIC_SIGNALS = "traffic-signals"
WORD_COUNT_SCHEMA = schema("word STRING, count BIGINT")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages", TOPIC_MESSAGES)


def topic_values(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return _messages(spark, root).where(F.col("topic") == topic)


def _chatter_text(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Chatter messages' columns, spread over all task slots for tokenizing."""
    return spread_for_cpu_work(topic_values(spark, root, CHATTER).select(*cols))


# ---------------------------------------------------------------- delivery metrics


def topic_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: deliveries read, distinct records (topic, partition, offset) and repeats.

    Deliveries are first reduced to one row per record with its delivery count (a
    partial aggregate per task), then summed per topic, so no exact distinct over a
    whole topic is held in one place.
    """
    per_record = _messages(spark, root).groupBy("topic", "kpartition", "koffset").agg(F.count("*").alias("d"))
    return per_record.groupBy("topic").agg(
        F.sum("d").alias("n_deliveries"), F.count("*").alias("n_records")
    ).withColumn("n_repeats", F.col("n_deliveries") - F.col("n_records"))


TOPIC_DUPLICATE_DELIVERIES_SQL = """
SELECT topic, count(*) AS n_deliveries, count(DISTINCT (kpartition, koffset)) AS n_records,
       count(*) - count(DISTINCT (kpartition, koffset)) AS n_repeats
FROM topic_messages GROUP BY topic
"""


def topic_offset_progress(spark: SparkSession, root: str) -> DataFrame:
    """A consumer's position per topic partition: next offset to read, records and deliveries seen."""
    per_record = _messages(spark, root).groupBy("topic", "kpartition", "koffset").agg(F.count("*").alias("d"))
    return per_record.groupBy("topic", "kpartition").agg(
        (F.max("koffset") + 1).alias("next_offset"), F.count("*").alias("n_records"), F.sum("d").alias("n_deliveries")
    )


TOPIC_OFFSET_PROGRESS_SQL = """
SELECT topic, kpartition, max(koffset) + 1 AS next_offset, count(DISTINCT koffset) AS n_records,
       count(*) AS n_deliveries
FROM topic_messages GROUP BY 1, 2
"""

def topic_timestamp_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records, records timestamped earlier than the record before them in
    offset order, and the largest such lag in seconds.

    This is the disorder a streaming job's lateness bound has to absorb. Redeliveries
    are reduced to one row per record first. Each record is joined to its predecessor
    on (topic, partition, offset - 1), an equi-join with no hot key, instead of a
    window over a whole partition, which could hold a third of all records.
    """
    records = _messages(spark, root).groupBy("topic", "kpartition", "koffset").agg(F.max("msg_ts").alias("ts"))
    before = records.select(
        "topic", "kpartition", (F.col("koffset") + 1).alias("koffset"), F.col("ts").alias("prev_ts")
    )
    paired = records.join(before, ["topic", "kpartition", "koffset"], "left")
    lag = F.unix_micros(F.col("prev_ts")) - F.unix_micros(F.col("ts"))
    late = F.col("prev_ts").isNotNull() & (lag > 0)
    return paired.groupBy("topic").agg(
        F.count("*").alias("n_records"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_out_of_order"),
        (F.max(F.when(late, lag)) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


TOPIC_TIMESTAMP_DISORDER_SQL = """
WITH r AS (SELECT topic, kpartition, koffset, max(msg_ts) AS ts FROM topic_messages GROUP BY ALL),
p AS (SELECT r.*, b.ts AS prev_ts FROM r LEFT JOIN r b
      ON r.topic = b.topic AND r.kpartition = b.kpartition AND r.koffset = b.koffset + 1),
l AS (SELECT *, epoch_us(prev_ts) - epoch_us(ts) AS lag FROM p)
SELECT topic, count(*) AS n_records,
       sum(CASE WHEN prev_ts IS NOT NULL AND lag > 0 THEN 1 ELSE 0 END)::BIGINT AS n_out_of_order,
       max(CASE WHEN prev_ts IS NOT NULL AND lag > 0 THEN lag END) / 1000000.0 AS max_lag_seconds
FROM l GROUP BY topic
"""

# ---------------------------------------------------------------- tokens and word counts

_TOKENS_SQL = """
WITH m AS (SELECT kpartition, koffset, msg_value FROM topic_messages WHERE topic = 'chatter' AND msg_value IS NOT NULL),
l AS (SELECT kpartition, koffset, unnest(string_split(msg_value, chr(10))) AS line,
             unnest(range(0, len(string_split(msg_value, chr(10))))) AS line_no FROM m),
s AS (SELECT *, regexp_replace(line, '\\W+$', '') AS stripped FROM l WHERE line = '' OR regexp_replace(line, '\\W+$', '') <> ''),
t AS (SELECT kpartition, koffset, line_no, regexp_split_to_array(stripped, '\\W') AS toks FROM s)
"""


def chatter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every chatter message, with its line and position."""
    msgs = _chatter_text(spark, root, "kpartition", "koffset", "msg_value")
    t = tokens(msgs, "msg_value", keep=["kpartition", "koffset"])
    return t.select("kpartition", "koffset", F.col("line_no").cast("int"), F.col("pos").cast("int"), "token")


CHATTER_TOKENS_SQL = _TOKENS_SQL + """
SELECT kpartition, koffset, line_no::INTEGER AS line_no, pos::INTEGER AS pos, token FROM (
  SELECT kpartition, koffset, line_no, unnest(toks) AS token, unnest(range(0, len(toks))) AS pos FROM t)
"""

CHATTER_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT token AS word, count(*) AS count FROM (SELECT unnest(toks) AS token FROM t) GROUP BY 1
"""


def chatter_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over every chatter message, redeliveries counted each time."""
    return word_count(_chatter_text(spark, root, "msg_value"), "msg_value")


def chatter_word_count_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count chatter words and replace ``output`` with one CSV file with a header; return its rows."""
    output = output or work_dir(spark, "chatter_word_counts")
    write_single_csv(chatter_word_counts(spark, root), output, **ROUND_TRIP_OPTIONS)
    return read_csv_round_trip(spark, output, WORD_COUNT_SCHEMA)


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent chatter words, ties broken by word (code point order)."""
    counts = chatter_word_counts(spark, root)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    # The window numbers at most k rows: the top-k is taken first.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).alias("rank"), "word", "count"
    )


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM (
{CHATTER_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def chatter_distinct_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct chatter tokens (HyperLogLog++, 1 % relative standard deviation)."""
    return words(_chatter_text(spark, root, "msg_value"), "msg_value").agg(approx_distinct("word", 0.01).alias("n_distinct"))


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over the whole document table."""
    docs = read_table(spark, root, "documents", DOCUMENTS).select("text")
    return word_count(spread_for_cpu_work(docs), "text")


DOCUMENTS_WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
     t AS (SELECT line, regexp_replace(line, '\\W+$', '') AS s FROM l)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(s, '\\W')) AS word FROM t WHERE line = '' OR s <> '')
GROUP BY word
"""

# ---------------------------------------------------------------- JSON people updates


def _json_field(fields: F.Column, name: str) -> F.Column:
    """The first field whose name equals ``name`` ignoring case, as a variant (NULL if absent)."""
    hits = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == F.lit(name))
    return F.get(hits, 0)["value"]


def parse_person_update(value: F.Column) -> F.Column:
    """Bind a JSON person update by field name (case-insensitively) to (name, age).

    ``name`` is kept when it is a JSON string and ``age`` when it is a JSON integer in
    32-bit range; anything else, and broken JSON, gives NULL fields instead of failing
    or dropping the record.
    """
    # The parser stops at the end of the first value. Text after it, or a bracket too many,
    # breaks at least one of two wrappings.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,variant>>", strict)
    boxed = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "struct<v:map<string,variant>>", strict)
    fields = F.when((F.size(listed) == 1) & boxed["v"].isNotNull(), listed[0])
    name, age = _json_field(fields, "name"), _json_field(fields, "age")
    return F.struct(
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("name"),
        F.when(F.schema_of_variant(age) == "BIGINT", F.try_variant_get(age, "$", "int")).alias("age"),
    )


def people_updates(msgs: DataFrame) -> DataFrame:
    """Parsed people updates with their topic coordinates."""
    parsed = msgs.withColumn("__p", parse_person_update(F.col("msg_value")))
    return parsed.select("topic", "kpartition", "koffset", "msg_key", "msg_ts", F.col("__p.name").alias("name"),
                         F.col("__p.age").alias("age"))


def people_updates_band(spark: SparkSession, root: str) -> DataFrame:
    """Bind JSON people updates by field name and label them with the four age bands."""
    upd = people_updates(topic_values(spark, root, PEOPLE_UPDATES)).withColumn(
        "classification", F.lit(None).cast("string")
    )
    labelled = apply_rules(upd, rs.age_bands())
    return labelled.select("topic", "kpartition", "koffset", "msg_key", "name", "age", "classification")


# ---------------------------------------------------------------- sensors


def sensor_distinct_by_city_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct sensors per city id (NULL city is its own group)."""
    obs = read_table(spark, root, "traffic_obs", TRAFFIC_OBS)
    return obs.groupBy("cid").agg(F.count("*").alias("n_rows"), approx_distinct("sensor_id", 0.01).alias("n_sensors"))


PEOPLE_UPDATES_BAND_SQL = """
WITH m AS (
  SELECT topic, kpartition, koffset, msg_key,
         CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM topic_messages WHERE topic = 'people-updates'),
p AS (
  SELECT topic, kpartition, koffset, msg_key,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age
  FROM m)
SELECT *, CASE WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD' WHEN age < 60 THEN 'ADULT'
               WHEN age >= 60 THEN 'SENIOR' END AS classification
FROM p
"""

SENSOR_ROWS_BY_CITY_SQL = "SELECT cid, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors FROM traffic_obs GROUP BY 1"
