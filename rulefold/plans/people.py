"""Jobs over the people feed: band labels, rule arithmetic, validation routing and the current-person table.

Every job reads the Parquet feed under a declared schema and compiles its rules into
projections, so each is one scan with a fused projection (plus one aggregate or one
shuffle by person where the job needs it).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.operators import rulesets as rs
from rulefold.operators.merge import latest_per_key, upsert_latest
from rulefold.operators.rules import apply_rules, conform_to, repeat_rules, select_groups, split_valid
from rulefold.operators.shape import audit_columns, conform_schema
from rulefold.plans.topics import PEOPLE_UPDATES, people_updates
from rulefold.session import work_dir
from rulefold.sources.tables import PERSON_RECORD, PERSONS, TOPIC_MESSAGES, read_table, schema


def _persons(spark: SparkSession, root: str, schema: StructType = PERSONS) -> DataFrame:
    return read_table(spark, root, "persons", schema)


# ---------------------------------------------------------------- four bands

def people_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean age per four-band label, over people with a known age."""
    df = _persons(spark, root).select("age", "classification").where(F.col("age").isNotNull())
    labelled = apply_rules(df, rs.age_bands())
    return labelled.groupBy("classification").agg(
        F.count("*").alias("n"), F.round(F.avg(F.col("age").cast("long")), 2).alias("avg_age")
    )


PEOPLE_BAND_COUNTS_SQL = """
SELECT CASE WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
            WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS classification,
       count(*) AS n, round(avg(age::BIGINT), 2) AS avg_age
FROM persons WHERE age IS NOT NULL GROUP BY 1
"""


def label_people(df: DataFrame) -> DataFrame:
    """Four-band labels; a NULL age keeps the row's input label."""
    return apply_rules(df, rs.age_bands())


def people_band_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Read the feed under the person record schema, label every row, write the labelled table."""
    output = output or work_dir(spark, "people_bands")
    labelled = label_people(_persons(spark, root, PERSON_RECORD))
    labelled.write.mode("error").parquet(output)
    return spark.read.parquet(output)


PEOPLE_BAND_JOB_SQL = """
SELECT person_id, name, age,
       CASE WHEN age IS NULL THEN classification WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
            WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS classification
FROM persons
"""

# ---------------------------------------------------------------- five bands and groups


def person_five_bands(spark: SparkSession, root: str) -> DataFrame:
    """The general and senior rule sets composed: seniors split at 75."""
    df = _persons(spark, root).select("person_id", "age", "classification")
    return apply_rules(df, rs.five_bands())


PERSON_FIVE_BANDS_SQL = """
SELECT person_id, age,
       CASE WHEN age IS NULL THEN classification WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
            WHEN age < 60 THEN 'ADULT' WHEN age < 75 THEN 'SENIOR' ELSE 'SUPER SENIOR' END AS classification
FROM persons
"""


def person_rule_groups(spark: SparkSession, root: str, order: tuple[str, ...] = ("general", "senior")) -> DataFrame:
    """Named rule groups run in the configured order, each seeing the previous group's labels."""
    df = _persons(spark, root).select("person_id", "age", "classification")
    rules = rs.age_bands(group="general") + rs.senior_relabel(group="senior")
    return apply_rules(df, select_groups(rules, order))


PERSON_RULE_GROUPS_SQL = """
WITH g AS (
  SELECT person_id, age,
         CASE WHEN age IS NULL THEN classification WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
              WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS classification
  FROM persons)
SELECT person_id, age,
       CASE WHEN classification = 'SENIOR' AND age >= 75 THEN 'SUPER SENIOR' ELSE classification END AS classification
FROM g
"""

# ---------------------------------------------------------------- age arithmetic


def person_age_increments(spark: SparkSession, root: str) -> DataFrame:
    """The three age rules once each in declared order, on 64-bit ages."""
    df = _persons(spark, root).select("person_id", F.col("age").alias("age_in"), F.col("age").cast("long").alias("age"))
    return apply_rules(df, rs.age_increment_stages()).select("person_id", "age_in", F.col("age").alias("age_out"))


PERSON_AGE_INCREMENTS_SQL = """
WITH a AS (SELECT person_id, age AS age_in, age::BIGINT AS a0 FROM persons),
     b AS (SELECT *, CASE WHEN a0 >= 18 THEN a0 + 6 ELSE a0 END AS a1 FROM a),
     c AS (SELECT *, CASE WHEN a1 >= 60 THEN a1 + 12 ELSE a1 END AS a2 FROM b)
SELECT person_id, age_in, CASE WHEN a2 >= 0 THEN a2 + 12 ELSE a2 END AS age_out FROM c
"""


def person_age_rules_repeat(spark: SparkSession, root: str, max_steps: int = 3) -> DataFrame:
    """Fire the first matching age rule per step until none matches or ``max_steps`` is reached."""
    df = _persons(spark, root).select("person_id", F.col("age").alias("age_in"))
    out = repeat_rules(df, rs.age_increment_step_rules(), {"age": F.col("age_in").cast("long")}, max_steps)
    return out.select("person_id", "age_in", F.col("age").alias("age_out"), "steps", "converged")


def _repeat_sql(max_steps: int) -> str:
    step = "CASE WHEN {a} >= 18 THEN {a} + 6 WHEN {a} >= 60 THEN {a} + 12 WHEN {a} >= 0 THEN {a} + 12 ELSE {a} END"
    fired = "CASE WHEN {a} >= 0 THEN 1 ELSE 0 END"
    parts = ["s0 AS (SELECT person_id, age AS age_in, age::BIGINT AS a, 0 AS steps FROM persons)"]
    for i in range(1, max_steps + 1):
        parts.append(
            f"s{i} AS (SELECT person_id, age_in, {step.format(a='a')} AS a, "
            f"steps + {fired.format(a='a')} AS steps FROM s{i - 1})"
        )
    return (
        "WITH " + ",\n".join(parts) + "\n"
        f"SELECT person_id, age_in, a AS age_out, steps::INTEGER AS steps, "
        f"(a IS NULL OR a < 0) AS converged FROM s{max_steps}"
    )


# Every age rule needs a non-negative age, so a row settles exactly when its age is NULL or negative.
PERSON_AGE_RULES_REPEAT_SQL = _repeat_sql(3)


def person_age_guard(spark: SparkSession, root: str) -> DataFrame:
    """The ordered age rules on 32-bit ages; an out-of-range result fails only that row."""
    df = _persons(spark, root).select("person_id", F.col("age").alias("age_in"), F.col("age").cast("long").alias("age"))
    out = apply_rules(df, rs.age_increment_stages(), guards={"age": rs.int_range_guard})
    return out.select("person_id", "age_in", F.col("age").cast("int").alias("age_out"), "error")


PERSON_AGE_GUARD_SQL = """
WITH a AS (SELECT person_id, age AS age_in, age::BIGINT AS a0 FROM persons),
     b AS (SELECT *, CASE WHEN a0 >= 18 THEN a0 + 6 ELSE a0 END AS a1,
                     CASE WHEN a0 >= 18 AND a0 + 6 > 2147483647 THEN 'Adult Rule' END AS e1 FROM a),
     c AS (SELECT *, CASE WHEN a1 >= 60 THEN a1 + 12 ELSE a1 END AS a2,
                     CASE WHEN a1 >= 60 AND a1 + 12 > 2147483647 THEN 'Senior Rule' END AS e2 FROM b),
     d AS (SELECT *, CASE WHEN a2 >= 0 THEN a2 + 12 ELSE a2 END AS a3,
                     CASE WHEN a2 >= 0 AND a2 + 12 > 2147483647 THEN 'always Rule' END AS e3 FROM c)
SELECT person_id, age_in,
       CASE WHEN coalesce(e1, e2, e3) IS NULL THEN a3 ELSE age_in END::INTEGER AS age_out,
       coalesce(e1, e2, e3) AS error
FROM d
"""

# ---------------------------------------------------------------- schema binding


def persons_conform(spark: SparkSession, root: str) -> DataFrame:
    """Bind the feed by name to the (name, age, classification) record; fail early if a field is missing."""
    record = schema("name STRING, age INT, classification STRING")
    return conform_schema(_persons(spark, root), record)


PERSONS_CONFORM_SQL = "SELECT name, age, classification FROM persons"

# ---------------------------------------------------------------- validation routing

VALID_SCHEMA = schema(
    "person_id BIGINT, name STRING, age INT, classification STRING, row_start_dt TIMESTAMP, "
    "row_end_dt TIMESTAMP, source_file STRING, error_type STRING, error_message STRING"
)
VALIDATION_TYPE = "Business Rules Management"


def validate_people(df: DataFrame, load_time: datetime) -> tuple[DataFrame, DataFrame]:
    """Derive error columns under the declared output schema, label valid rows, and split.

    Returns (valid, invalid), both stamped with the same ``load_time``.
    """
    staged = conform_to(df, VALID_SCHEMA)
    bands = [r.__class__(r.name, F.col("error_type").isNull() & r.when, r.then, r.group) for r in rs.age_bands()]
    decided = apply_rules(staged, [rs.person_validation(), bands])
    valid, invalid = split_valid(decided, F.col("error_type").isNull())
    valid = audit_columns(valid, drop=["error_type", "error_message"], load_time=load_time)
    invalid = audit_columns(
        invalid.select("person_id", "name", "age", "classification", "source_file", "error_type", "error_message"),
        tags={"validation_type": VALIDATION_TYPE},
        load_time=load_time,
    )
    return valid, invalid


def person_validation_job(
    spark: SparkSession, root: str, valid_out: str, invalid_out: str, load_time: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to the valid table and failing rows to the error table, one stamp for both."""
    load_time = load_time or datetime.now(timezone.utc)
    valid, invalid = validate_people(_persons(spark, root), load_time)
    valid.write.mode("error").parquet(valid_out)
    invalid.write.mode("error").parquet(invalid_out)
    return spark.read.parquet(valid_out), spark.read.parquet(invalid_out)


def person_rules_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job and return its valid table."""
    base = work_dir(spark, "person_validation")
    valid, _ = person_validation_job(spark, root, f"{base}/valid", f"{base}/invalid")
    return valid


def person_rules_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job and return its error table."""
    base = work_dir(spark, "person_validation")
    _, invalid = person_validation_job(spark, root, f"{base}/valid", f"{base}/invalid")
    return invalid


# ---------------------------------------------------------------- current-person table


def current_persons(df: DataFrame) -> DataFrame:
    """Each person's latest version: greatest row_start_dt, ties by greater source_file."""
    versions = df.select("person_id", "row_start_dt", "source_file", "name", "age", "classification")
    latest = latest_per_key(versions, ["person_id"], ["row_start_dt", "source_file"])
    return latest.select("person_id", "name", "age", "classification", "row_start_dt")


def persons_current_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the versioned feed into the current-person table at ``target``."""
    target = target or work_dir(spark, "current_persons")
    batch = _persons(spark, root).select("person_id", "row_start_dt", "source_file", "name", "age", "classification")
    merged = upsert_latest(spark, target, batch, ["person_id"], ["row_start_dt", "source_file"])
    return merged.select("person_id", "name", "age", "classification", "row_start_dt")


PERSONS_CURRENT_MERGE_SQL = """
SELECT person_id, name, age, classification, row_start_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY row_start_dt DESC, source_file DESC) AS rn
  FROM persons) WHERE rn = 1
"""


def person_candidates(versions: DataFrame, messages: DataFrame) -> DataFrame:
    """Versions of the people feed and usable updates from the topic, one below the other.

    An update counts if it has a name and an age and its key is a person id.
    """
    feed = versions.select(
        "person_id", "name", "age", "classification", F.col("row_start_dt").alias("updated_at"), F.lit(False).alias("from_topic"),
        F.lit(None).cast("int").alias("kpartition"), F.lit(None).cast("long").alias("koffset"), "source_file",
    )
    key = F.when(F.col("msg_key").rlike(r"^-?[0-9]+\z"), F.col("msg_key").try_cast("long"))
    updates = people_updates(messages.where(F.col("topic") == PEOPLE_UPDATES)).select(
        key.alias("person_id"), "name", "age", F.lit(None).cast("string").alias("classification"), F.col("msg_ts").alias("updated_at"),
        F.lit(True).alias("from_topic"), "kpartition", "koffset", F.lit(None).cast("string").alias("source_file"),
    )
    return feed.unionByName(updates.where("person_id is not null and name is not null and age is not null"))


def people_master_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current record per person from the feed and the topic, with its age band, written as a table.

    The latest record wins, wherever it comes from; at the same time a version beats an
    update, and a later topic position an earlier one. Both sides are one table of
    candidates, so a person found on one side only needs no join, and each task sends one
    record per person to the shuffle.
    """
    output = output or work_dir(spark, "people_master")
    messages = read_table(spark, root, "topic_messages", TOPIC_MESSAGES)
    rows = person_candidates(_persons(spark, root), messages).withColumn("is_version", ~F.col("from_topic"))
    latest = latest_per_key(rows, ["person_id"], ["updated_at", "is_version", "kpartition", "koffset", "source_file"])
    label_people(latest).select("person_id", "name", "age", "classification", "updated_at", "from_topic").write.mode("error").parquet(output)
    return spark.read.parquet(output)


PEOPLE_MASTER_JOB_SQL = """
WITH m AS (
  SELECT msg_key, msg_ts, kpartition, koffset, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM topic_messages WHERE topic = 'people-updates'),
u AS (
  SELECT CASE WHEN regexp_full_match(msg_key, '-?[0-9]+') THEN TRY_CAST(msg_key AS BIGINT) END AS person_id,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
         msg_ts, kpartition, koffset
  FROM m),
updates AS (
  SELECT * FROM u WHERE person_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY msg_ts DESC, kpartition DESC, koffset DESC) = 1),
versions AS (
  SELECT * FROM persons QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY row_start_dt DESC, source_file DESC) = 1),
merged AS (
  SELECT coalesce(v.person_id, u.person_id) AS person_id, v.classification AS own, u.person_id IS NOT NULL AND (v.person_id IS NULL OR u.msg_ts > v.row_start_dt) AS from_topic,
         v.name AS v_name, v.age AS v_age, v.row_start_dt, u.name AS u_name, u.age AS u_age, u.msg_ts
  FROM versions v FULL JOIN updates u ON v.person_id = u.person_id),
chosen AS (
  SELECT person_id, CASE WHEN from_topic THEN u_name ELSE v_name END AS name, CASE WHEN from_topic THEN u_age ELSE v_age END AS age, own,
         CASE WHEN from_topic THEN msg_ts ELSE row_start_dt END AS updated_at, from_topic FROM merged)
SELECT person_id, name, age,
       CASE WHEN age IS NULL THEN own WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD' WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS classification,
       updated_at, from_topic
FROM chosen
"""


# ---------------------------------------------------------------- version chain checks


def persons_version_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: versions it delivered and those whose validity dates break the chain.

    A person's versions should form one chain: each ``row_end_dt`` is the start of
    another version of that person, and only the newest version is open (NULL end).
    Counted per file: open versions, open ones that are not the person's newest,
    newest ones that are closed, ends not after their start, and ends at which no
    version of the person starts. The current-person table trusts these dates, so
    a file with breaks is worth a look before it is merged.

    Copies (same person_id and row_start_dt) are one version, combined before the
    shuffle. The end check is a left join on (person_id, end) against (person_id,
    start), so one person's versions spread over many join keys; the newest start
    per person is a partial and final aggregate joined back on person_id.
    """
    versions = _persons(spark, root).select("person_id", "row_start_dt", "row_end_dt", "source_file").dropDuplicates(
        ["person_id", "row_start_dt"]
    )
    starts = versions.select(
        "person_id", F.col("row_start_dt").alias("row_end_dt"), F.lit(True).alias("end_starts_version")
    )
    newest = versions.groupBy("person_id").agg(F.max("row_start_dt").alias("newest_start"))
    checked = versions.join(starts, ["person_id", "row_end_dt"], "left").join(newest, "person_id")
    start, end = F.col("row_start_dt"), F.col("row_end_dt")
    return checked.groupBy("source_file").agg(
        F.count("*").alias("n_versions"),
        F.count(F.when(end.isNull(), 1)).alias("n_open"),
        F.count(F.when(end.isNull() & (start < F.col("newest_start")), 1)).alias("n_open_not_newest"),
        F.count(F.when(end.isNotNull() & (start == F.col("newest_start")), 1)).alias("n_newest_closed"),
        F.count(F.when(end <= start, 1)).alias("n_end_not_after_start"),
        F.count(F.when(end.isNotNull() & F.col("end_starts_version").isNull(), 1)).alias("n_end_starts_nothing"),
    )


PERSONS_VERSION_INTEGRITY_SQL = """
WITH v AS (SELECT DISTINCT person_id, row_start_dt, row_end_dt, source_file FROM persons),
newest AS (SELECT person_id, max(row_start_dt) AS newest_start FROM v GROUP BY 1),
c AS (
  SELECT v.*, n.newest_start,
         EXISTS (SELECT 1 FROM v w WHERE w.person_id = v.person_id AND w.row_start_dt = v.row_end_dt) AS end_starts
  FROM v JOIN newest n USING (person_id))
SELECT source_file, count(*) AS n_versions,
       count(*) FILTER (WHERE row_end_dt IS NULL) AS n_open,
       count(*) FILTER (WHERE row_end_dt IS NULL AND row_start_dt < newest_start) AS n_open_not_newest,
       count(*) FILTER (WHERE row_end_dt IS NOT NULL AND row_start_dt = newest_start) AS n_newest_closed,
       count(*) FILTER (WHERE row_end_dt <= row_start_dt) AS n_end_not_after_start,
       count(*) FILTER (WHERE row_end_dt IS NOT NULL AND NOT end_starts) AS n_end_starts_nothing
FROM c GROUP BY 1
"""


def person_band_changes(spark: SparkSession, root: str) -> DataFrame:
    """When people moved from one age band to another, between consecutive valid versions.

    Versions without a valid age are passed over. A person has few versions, so the window
    over one person stays small however large the feed is.
    """
    versions = read_table(spark, root, "persons", PERSONS).select("person_id", "row_start_dt", "age").where("age >= 0").distinct()
    banded = apply_rules(versions.withColumn("classification", F.lit(None).cast("string")), rs.age_bands())
    before = F.lag("classification").over(Window.partitionBy("person_id").orderBy("row_start_dt"))
    return banded.withColumn("from_band", before).where(F.col("from_band") != F.col("classification")).select(
        "person_id", F.col("row_start_dt").alias("changed_at"), "from_band", F.col("classification").alias("to_band")
    )


PERSON_BAND_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT person_id, row_start_dt, CASE WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
         WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS band
  FROM persons WHERE age >= 0),
b AS (SELECT *, lag(band) OVER (PARTITION BY person_id ORDER BY row_start_dt) AS from_band FROM v)
SELECT person_id, row_start_dt AS changed_at, from_band, band AS to_band FROM b WHERE from_band <> band
"""


# ---------------------------------------------------------------- rule changes


def compare_rule_sets(versions: DataFrame, old: list, new: list, output: str) -> DataFrame:
    """Label each distinct version by two rule sets and report how many change, before the new one goes live.

    Both sets start from the stored row. The versions whose label changes are written to
    ``output``/changed with ``old_label`` and ``new_label``, and the number of versions and
    people for each pair of labels, equal ones too, to ``output``/pairs, which is returned.
    """
    spark = versions.sparkSession
    stored = versions.distinct().withColumn("stored", F.col("classification"))
    labelled = apply_rules(stored, old).withColumn("old_label", F.col("classification")).withColumn("classification", F.col("stored"))
    labelled = apply_rules(labelled, new).withColumn("new_label", F.col("classification")).withColumn("classification", F.col("stored"))
    labelled = labelled.drop("stored").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled.where(~F.col("old_label").eqNullSafe(F.col("new_label"))).write.mode("error").parquet(f"{output}/changed")
        pairs = labelled.groupBy("old_label", "new_label").agg(F.count("*").alias("n_versions"), F.count_distinct("person_id").alias("n_people"))
        pairs.write.mode("error").parquet(f"{output}/pairs")
    finally:
        labelled.unpersist()
    return spark.read.parquet(f"{output}/pairs")


def person_ruleset_impact(spark: SparkSession, root: str) -> DataFrame:
    """What changes if the five age bands replace the four: versions and people for each pair of labels."""
    return compare_rule_sets(_persons(spark, root), rs.age_bands(), rs.five_bands(), work_dir(spark, "ruleset_impact"))


PERSON_RULESET_IMPACT_SQL = """
WITH v AS (SELECT DISTINCT * FROM persons),
l AS (
  SELECT person_id,
         CASE WHEN age IS NULL THEN classification WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
              WHEN age < 60 THEN 'ADULT' ELSE 'SENIOR' END AS old_label,
         CASE WHEN age IS NULL THEN classification WHEN age < 5 THEN 'INFANT' WHEN age < 18 THEN 'CHILD'
              WHEN age < 60 THEN 'ADULT' WHEN age < 75 THEN 'SENIOR' ELSE 'SUPER SENIOR' END AS new_label
  FROM v)
SELECT old_label, new_label, count(*) AS n_versions, count(DISTINCT person_id) AS n_people FROM l GROUP BY 1, 2
"""
