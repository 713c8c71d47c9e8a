"""An outbox of numbered batches, through which a stream publishes every record exactly once.

A batch is written aside first and then moved to its number in one step. A number that
exists is complete, so publishing the batch again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators.merge import latest_per_key
from rulefold.plans.traffic import decide
from rulefold.sources import fs

RECORD = "key string, value string, topic string"


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as a whole, or do nothing if that folder exists."""
    spark = df.sparkSession
    if not fs.exists(spark, folder):
        parent = folder.rsplit("/", 1)[0]
        aside = f"{parent}/_attempt-{uuid.uuid4().hex}"  # readers skip such names
        df.write.parquet(aside)
        fs.rename(spark, aside, folder)


def publish_once(records: DataFrame, topic: str, batch_id: int, outbox: str, bootstrap_servers: str | None = None) -> None:
    """Publish string ``key``/``value`` records as batch ``batch_id`` of a topic, once.

    ``outbox`` is the topic's folder of batches; it is the recorded topic itself. With
    ``bootstrap_servers`` the recorded batch then goes to Kafka and is marked as sent. Only a
    failure between these two steps sends a batch to Kafka again, with the same records.
    """
    spark, folder, sent = records.sparkSession, f"{outbox}/batch_id={batch_id}", f"{outbox}/_sent-{batch_id}"
    text = records.select(F.col("key").cast("string"), F.col("value").cast("string"), F.lit(topic).alias("topic"))
    write_once(text, folder)
    if bootstrap_servers and not fs.exists(spark, sent):
        spark.read.schema(RECORD).parquet(folder).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        fs.create_empty(spark, sent)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """All records published through an outbox."""
    if not fs.exists(spark, outbox):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(outbox).select("key", "value", "topic")


def action_changes(obs: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observations that change their sensor's action, and each sensor's newest decided observation.

    ``obs`` are decided observations in a batch; they count in the order of ingestion, ties
    by ``obs_id``. ``before`` holds the newest ones of earlier batches. An observation that is
    not newer than all earlier ones of its sensor is late or a copy and changes nothing.
    """
    state = ["sensor_id", "observed_at", "action"]
    arrival = Window.partitionBy("sensor_id").orderBy("ingested_at", "obs_id")
    known = before.select("sensor_id", F.col("observed_at").alias("known_at"), F.col("action").alias("known_action"))
    rows = obs.join(known, "sensor_id", "left").withColumn("newest", F.max("observed_at").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
    current = rows.where(F.col("observed_at") > F.coalesce(F.greatest("newest", "known_at"), F.lit("0001-01-01").cast("timestamp")))
    changed = current.withColumn("previous", F.coalesce(F.lag("action").over(arrival), "known_action")).where(~F.col("previous").eqNullSafe(F.col("action")))
    return changed.select(obs.columns), latest_per_key(current.select(state).unionByName(before.select(state)), ["sensor_id"], ["observed_at"])


def action_change_writer(topic: str, outbox: str, states: str, bootstrap_servers: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each change of a sensor's action.

    After each batch the newest observation of every sensor is stored under ``states`` by
    batch number. A repeated batch starts from the same state and finds the same records.
    Of the states written by this run, only the last two are kept.
    """
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = batch.select("obs_id", "sensor_id", "observed_at", "ingested_at", "traffic_light", "cid")
        decided = decide(times, "traffic_light").where("action is not null").drop("traffic_light", "cid")
        schema = decided.select("sensor_id", "observed_at", "action").schema
        last = f"{states}/batch_id={batch_id - 1}"
        before = spark.read.schema(schema).parquet(last) if batch_id else spark.createDataFrame([], schema)
        changed, newest = action_changes(decided, before)
        value = F.concat_ws(",", "action", F.col("obs_id").cast("string"))
        publish_once(changed.select(F.col("sensor_id").alias("key"), value.alias("value")), topic, batch_id, outbox, bootstrap_servers)
        folder = f"{states}/batch_id={batch_id}"
        if not fs.exists(spark, folder):
            write_once(newest, folder)
            own.append(folder)
        while len(own) > 2:
            fs.delete(spark, own.pop(0))

    return write
