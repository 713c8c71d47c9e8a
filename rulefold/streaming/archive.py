"""A lasting archive of topic records: each record once, whatever is delivered again.

The archive itself remembers what was stored. A micro-batch looks only into the days and
offset ranges that it touches, so no stream state grows, and copies are recognised over
any distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rulefold.session import reliable_checkpoint
from rulefold.sources import fs
from rulefold.sources.tables import TOPIC_MESSAGES, schema
from rulefold.streaming import sinks
from rulefold.streaming.topics import as_topic_records

KEY = ["topic", "kpartition", "koffset"]
ARCHIVED = StructType([*TOPIC_MESSAGES, *schema("msg_date DATE")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Everything archived so far, in the recorded topic's columns and ``msg_date``."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ARCHIVED)
    return spark.read.schema(ARCHIVED).parquet(path).select(ARCHIVED.names)


def archive_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores new records by topic and UTC day.

    Copies of a record have its topic, partition, offset and time. A batch is compared with
    the stored records of its own topics, days and offset ranges, which the partitions and
    the files' statistics narrow down. A batch that is repeated after a failure therefore
    adds just what the failed attempt left out.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
        records = reliable_checkpoint(batch.withColumn("msg_date", day).dropDuplicates(KEY))
        ranges = records.groupBy("topic", "msg_date").agg(F.min("koffset").alias("low"), F.max("koffset").alias("high")).collect()
        if not ranges:
            return
        touched = reduce(or_, ((F.col("topic") == r.topic) & (F.col("msg_date") == r.msg_date) & F.col("koffset").between(r.low, r.high) for r in ranges))
        stored = read_archive(spark, path).where(touched).select(KEY)
        new = records.join(stored, KEY, "left_anti")
        new.hint("rebalance", "topic", "msg_date").sortWithinPartitions("topic", "msg_date", "koffset").write.mode("append").partitionBy("topic", "msg_date").parquet(path)

    return write


def start_archive(records: DataFrame, path: str, checkpoint: str, **options) -> StreamingQuery:
    """Archive a stream of Kafka-shaped records; the checkpoint holds the position in the topic."""
    return sinks.start(as_topic_records(records), checkpoint, for_each_batch=archive_writer(path), **options)
