"""The stored people table over time: full histories from late updates, and erasure on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators.merge import upsert_latest
from rulefold.operators.rewrite import delete_rows
from rulefold.plans.people import person_candidates
from rulefold.plans.topics import PEOPLE_UPDATES
from rulefold.session import work_dir
from rulefold.sources.tables import PERSONS, TOPIC_MESSAGES, read_table

# ---------------------------------------------------------------- histories


def _chain(entries: DataFrame) -> DataFrame:
    """Mark the entries that change a person, and end each at the start of the person's next change.

    A window over one person holds that person's entries only, and spills if they are many.
    """
    by_start = Window.partitionBy("person_id").orderBy("row_start_dt")
    same = F.lag("name").over(by_start).eqNullSafe(F.col("name")) & F.lag("age").over(by_start).eqNullSafe(F.col("age"))
    first = F.row_number().over(by_start) == 1
    marked = entries.withColumn("is_change", ~F.col("from_topic") | first | ~same)
    # Counted from the latest entry back, so that each row adds to a running minimum.
    later = Window.partitionBy("person_id").orderBy(F.desc("row_start_dt")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.min(F.when(F.col("is_change"), F.col("row_start_dt"))).over(later)
    return marked.withColumn("row_end_dt", end).select(*entries.columns)


def merge_history(spark: SparkSession, target: str, candidates: DataFrame) -> DataFrame:
    """Merge versions and updates (see :func:`person_candidates`) into the versioned people at ``target``.

    A person has one entry for each start: a version of the feed before an update, then the later
    topic position. Updates that change neither name nor age open no version. They stay in the
    table unmarked, because an update that arrives later may fall in front of them and make
    them a change. So neither the order of arrival, nor how entries are cut into batches,
    nor a repeated batch changes the history. A merge rewrites only the buckets of the people it names.
    """
    batch = candidates.select(
        "person_id", F.col("updated_at").alias("row_start_dt"), (~F.col("from_topic")).alias("is_version"), "kpartition", "koffset", "source_file",
        "name", "age", "from_topic", F.lit(None).cast("boolean").alias("is_change"), F.lit(None).cast("timestamp").alias("row_end_dt"),
    )
    order = ["is_version", "kpartition", "koffset", "source_file"]
    merged = upsert_latest(spark, target, batch, ["person_id", "row_start_dt"], order, bucket_by=["person_id"], derive=_chain)
    return merged.where("is_change").select("person_id", "name", "age", "row_start_dt", "row_end_dt", "from_topic")


def people_history_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every person's full history: the people feed, then the updates from the topic, merged into one table."""
    target = target or work_dir(spark, "people_history")
    messages = read_table(spark, root, "topic_messages", TOPIC_MESSAGES)
    candidates = person_candidates(read_table(spark, root, "persons", PERSONS), messages)
    merge_history(spark, target, candidates.where("not from_topic"))
    return merge_history(spark, target, candidates.where("from_topic"))


PEOPLE_HISTORY_MERGE_SQL = """
WITH m AS (
  SELECT msg_key, msg_ts, kpartition, koffset, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM topic_messages WHERE topic = 'people-updates'),
u AS (
  SELECT CASE WHEN regexp_full_match(msg_key, '-?[0-9]+') THEN TRY_CAST(msg_key AS BIGINT) END AS person_id,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
         msg_ts, kpartition, koffset
  FROM m),
entries AS (
  SELECT person_id, name, age, row_start_dt AS start, false AS from_topic, NULL AS kpartition, NULL AS koffset FROM persons
  UNION ALL
  SELECT person_id, name, age, msg_ts, true, kpartition, koffset FROM u WHERE person_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL),
one AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY person_id, start ORDER BY from_topic, kpartition DESC, koffset DESC) = 1),
before AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS last_name, lag(age) OVER w AS last_age
  FROM one WINDOW w AS (PARTITION BY person_id ORDER BY start)),
changes AS (SELECT * FROM before WHERE NOT from_topic OR n = 1 OR name IS DISTINCT FROM last_name OR age IS DISTINCT FROM last_age)
SELECT person_id, name, age, start AS row_start_dt, lead(start) OVER (PARTITION BY person_id ORDER BY start) AS row_end_dt, from_topic
FROM changes
"""

# ---------------------------------------------------------------- erasure


def erasure_requests(messages: DataFrame) -> DataFrame:
    """People to erase, each with the time of the latest request: ``person_id``, ``erase_until``.

    A record without a value asks to erase the person whose id, in decimal, is exactly its key.
    """
    person = F.col("msg_key").try_cast("long")
    asked = messages.where((F.col("topic") == PEOPLE_UPDATES) & F.col("msg_value").isNull() & (person.cast("string") == F.col("msg_key")))
    return asked.groupBy(person.alias("person_id")).agg(F.max("msg_ts").alias("erase_until"))


def erase_people(spark: SparkSession, table: str, messages: DataFrame) -> int:
    """Erase from the Parquet table of people what the topic asks for; return the number of files rewritten.

    A request covers the versions that start at or before it. Repeated requests, their order and
    a second run change nothing, and files without such versions are not touched.
    """
    return delete_rows(spark, table, erasure_requests(messages), ["person_id"], F.col("row_start_dt") <= F.col("erase_until"))


def people_erase_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store the people feed as a table in order of person, then erase the people that the topic names.

    With ``table``, the people stored there are used as they are.
    """
    if table is None:
        table = work_dir(spark, "people")
        read_table(spark, root, "persons", PERSONS).repartitionByRange("person_id", "row_start_dt").write.mode("error").parquet(table)
    erase_people(spark, table, read_table(spark, root, "topic_messages", TOPIC_MESSAGES))
    return spark.read.schema(PERSONS).parquet(table)


PEOPLE_ERASE_JOB_SQL = """
SELECT p.* FROM persons p WHERE NOT EXISTS (
  SELECT 1 FROM topic_messages m
  WHERE m.topic = 'people-updates' AND m.msg_value IS NULL AND m.msg_key = p.person_id::VARCHAR AND p.row_start_dt <= m.msg_ts)
"""
