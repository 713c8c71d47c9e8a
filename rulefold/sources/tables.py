"""Declared schemas of the input tables and readers for them.

Reading under a declared schema means a drifted file fails or yields NULLs in a
known shape instead of silently changing the plan, and lets the Parquet reader
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "TIMESTAMP": TimestampType(), "DATE": DateType(), "BOOLEAN": BooleanType(),
}


def schema(ddl: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE"``; usable before any Spark session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


PERSONS = schema(
    "person_id BIGINT, name STRING, age INT, classification STRING, "
    "row_start_dt TIMESTAMP, row_end_dt TIMESTAMP, source_file STRING"
)
PERSON_RECORD = schema("person_id BIGINT, name STRING, age INT, classification STRING")
TRAFFIC_OBS = schema(
    "obs_id BIGINT, cid INT, traffic_light STRING, driving_style STRING, "
    "observed_at TIMESTAMP, ingested_at TIMESTAMP, sensor_id STRING"
)
CITIES = schema("city_id INT, city_name STRING, region_code STRING")
CASE_REPORTS = schema(
    "Id BIGINT, County STRING, Province_State STRING, Country_Region STRING, Population INT, "
    "Weight DOUBLE, Date TIMESTAMP, Target STRING, TargetValue DOUBLE"
)
TOPIC_MESSAGES = schema(
    "topic STRING, kpartition INT, koffset BIGINT, msg_key STRING, msg_value STRING, msg_ts TIMESTAMP"
)
TRAILER_LOADS = schema(
    "load_id BIGINT, dc_id INT, trailer_no STRING, carrier STRING, planned_cases INT, "
    "actual_cases INT, closed_at TIMESTAMP, calendar_date DATE"
)
LANDED_FILES = schema(
    "file_path STRING, feed STRING, layout STRING, separator STRING, skip_header INT, "
    "skip_footer INT, has_names BOOLEAN, landed_at TIMESTAMP, body STRING"
)
DOCUMENTS = schema("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``, under a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
