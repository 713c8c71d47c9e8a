"""Streaming jobs over recorded topics and observations, each run to completion and read back.

Each job starts a checkpointed query over the recorded topic table (read as a file
stream), lets it process everything that has arrived (``availableNow``), and returns
the sink's current contents. Run again with the same checkpoint, a job reads only
what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.operators.merge import read_current
from rulefold.plans.traffic import TRAFFIC_DECISION_SQL
from rulefold.plans.topics import CHATTER, PEOPLE_UPDATES, TRAFFIC_SIGNALS, parse_person_update
from rulefold.session import work_dir
from rulefold.sources import fs
from rulefold.sources.tables import TOPIC_MESSAGES, TRAFFIC_OBS, table_path
from rulefold.streaming import jobs, sinks
from rulefold.streaming.archive import read_archive, start_archive
from rulefold.streaming.lines import read_line_stream
from rulefold.streaming.outbox import action_change_writer, read_outbox
from rulefold.streaming.topics import decode, recorded_topic, render


def _table_stream(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files."""
    table = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if fs.is_folder(spark, table):
        return reader.parquet(table)
    folder, name = table.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _topic_stream(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """The recorded topic table (or one topic of it) as a stream, whether it is one file or a folder of part files."""
    return decode(recorded_topic(_table_stream(spark, root, "topic_messages", TOPIC_MESSAGES), topic))


def _read_sink(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """What a stream has written to ``path``; without any batch, an empty frame shaped as ``like``."""
    return spark.read.parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], like.schema)


def word_count_stream(spark: SparkSession, root: str, mode: str, base: str | None = None) -> DataFrame:
    """Run the running chatter word count in ``mode`` to the end of the input; return the counts."""
    base = base or work_dir(spark, f"word_count_{mode}")
    lines = _topic_stream(spark, root, CHATTER)
    q = jobs.start_word_count(lines, f"{base}/sink", f"{base}/checkpoint", mode=mode)
    q.awaitTermination()
    return jobs.word_count_result(spark, f"{base}/sink", mode)


def stream_word_count_complete(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts, the whole table emitted every batch."""
    return word_count_stream(spark, root, "complete")


def stream_word_count_update(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts, only changed words emitted; the result keeps each word's last count."""
    return word_count_stream(spark, root, "update")


def line_stream_word_count(
    spark: SparkSession, folder: str, base: str, mode: str = "complete", max_files: int | None = None
) -> DataFrame:
    """Running word count over text files arriving in ``folder``; returns the counts so far.

    Each micro-batch reads all new files, or at most ``max_files`` of them. The checkpoint under
    ``base`` holds the counts and the files already read, so running again after
    more files arrive continues the count.
    """
    lines = read_line_stream(spark, folder, max_files=max_files)
    q = jobs.start_word_count(lines, f"{base}/sink", f"{base}/checkpoint", mode=mode)
    q.awaitTermination()
    return jobs.word_count_result(spark, f"{base}/sink", mode)


def topic_consume_render(spark: SparkSession, root: str, topic: str = CHATTER) -> DataFrame:
    """Consume a topic, decode keys and values as strings and render each record as ``key->value``."""
    base = work_dir(spark, "topic_render")
    rendered = _topic_stream(spark, root, topic).select(
        F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"), render().alias("rendered")
    )
    sinks.start(rendered, f"{base}/checkpoint", sink_path=f"{base}/sink").awaitTermination()
    return _read_sink(spark, f"{base}/sink", rendered)


TOPIC_CONSUME_RENDER_SQL = """
SELECT kpartition, koffset, coalesce(msg_key, 'null') || '->' || coalesce(msg_value, 'null') AS rendered
FROM topic_messages WHERE topic = 'chatter'
"""


def traffic_topic_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decide each traffic signal record read from the topic stream; append decisions to a sink table."""
    base = work_dir(spark, "signal_decisions")
    decided = jobs.signal_decisions(_topic_stream(spark, root, TRAFFIC_SIGNALS))
    sinks.start(decided, f"{base}/checkpoint", sink_path=f"{base}/sink").awaitTermination()
    return _read_sink(spark, f"{base}/sink", decided)


TRAFFIC_TOPIC_DECISIONS_SQL = """
WITH s AS (SELECT kpartition, koffset, string_split(msg_value, ',') AS f FROM topic_messages WHERE topic = 'traffic-signals'),
p AS (SELECT kpartition, koffset,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS cid,
             f[2] AS light, f[3] AS style FROM s)
SELECT *, CASE WHEN light = 'green' THEN 'proceed' WHEN light = 'red' THEN 'stop'
               WHEN light = 'yellow' AND cid = 0 THEN 'accelerate'
               WHEN light = 'yellow' AND cid IS NOT NULL THEN 'stop' END AS action
FROM p
"""


def topic_archive_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Archive the records of all topics by topic and day, each once; return the archive.

    ``base`` holds the archive and the stream's position. Run again with the same one, the
    job continues where it stopped.
    """
    base = base or work_dir(spark, "topic_archive")
    start_archive(_topic_stream(spark, root), f"{base}/archive", f"{base}/checkpoint").awaitTermination()
    return read_archive(spark, f"{base}/archive")


TOPIC_ARCHIVE_SQL = "SELECT DISTINCT *, msg_ts::DATE AS msg_date FROM topic_messages"


def sensor_action_publish_stream(spark: SparkSession, root: str, topic: str = "sensor-actions", base: str | None = None) -> DataFrame:
    """Publish a record whenever a sensor's decided action changes; return the topic's records.

    ``base`` holds the topic's outbox and the stream's position and state. Run again with
    the same one, the job continues where it stopped.
    """
    base = base or work_dir(spark, "sensor_actions")
    writer = action_change_writer(topic, f"{base}/outbox", f"{base}/states")
    sinks.start(_table_stream(spark, root, "traffic_obs", TRAFFIC_OBS), f"{base}/checkpoint", for_each_batch=writer).awaitTermination()
    return read_outbox(spark, f"{base}/outbox").select("key", "value")


SENSOR_ACTION_PUBLISH_SQL = f"""
WITH d AS (
  SELECT DISTINCT o.sensor_id, o.obs_id, o.observed_at, o.ingested_at, d.action
  FROM traffic_obs o JOIN ({TRAFFIC_DECISION_SQL}) d USING (obs_id) WHERE d.action IS NOT NULL),
r AS (
  SELECT *, max(observed_at) OVER (PARTITION BY sensor_id ORDER BY ingested_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM d),
c AS (
  SELECT *, lag(action) OVER (PARTITION BY sensor_id ORDER BY ingested_at, obs_id) AS previous
  FROM r WHERE newest IS NULL OR observed_at > newest)
SELECT sensor_id AS key, action || ',' || obs_id::VARCHAR AS value FROM c WHERE previous IS DISTINCT FROM action
"""


def _prepare_updates(batch: DataFrame) -> DataFrame:
    parsed = batch.where(F.col("key").isNotNull()).withColumn("__p", parse_person_update(F.col("value")))
    return parsed.select(
        F.col("key").alias("msg_key"), F.col("timestamp").alias("msg_ts"), F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"), F.col("__p.name").alias("name"), F.col("__p.age").alias("age"),
    )


def people_updates_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest people update per key from the topic stream, merged into a table each batch."""
    base = work_dir(spark, "people_updates")
    target = f"{base}/table"
    writer = sinks.upsert_writer(target, ["msg_key"], ["msg_ts", "kpartition", "koffset"], _prepare_updates)
    sinks.start(_topic_stream(spark, root, PEOPLE_UPDATES), f"{base}/checkpoint", for_each_batch=writer).awaitTermination()
    current = read_current(spark, target)
    if current is None:
        current = spark.createDataFrame([], "msg_key string, name string, age int, msg_ts timestamp")
    return current.select("msg_key", "name", "age", "msg_ts")


PEOPLE_UPDATES_UPSERT_STREAM_SQL = """
WITH m AS (
  SELECT msg_key, msg_ts, kpartition, koffset, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM topic_messages WHERE topic = 'people-updates' AND msg_key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, kpartition DESC, koffset DESC) AS rn FROM m)
SELECT msg_key,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
       CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
       msg_ts
FROM r WHERE rn = 1
"""
