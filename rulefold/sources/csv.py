"""CSV files read with Spark's CSV reader: all strings, inferred types, or a declared schema.

The reader is parallel over files and splits. With ``drop_malformed`` a record whose
field count or field values do not fit the schema is discarded. Spark's own
``DROPMALFORMED`` mode checks a record only on the columns a query reads, so
``count()`` can keep records that a full read drops. Instead the file is read in
``PERMISSIVE`` mode with a corrupt-record column, and the filter that drops flagged
records also references every data column, so every query parses whole records and
sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

CORRUPT_COLUMN = "_corrupt_record"


def _reader(spark: SparkSession, header: bool, infer_schema: bool, schema, options):
    reader = spark.read.option("header", header).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    header: bool = True,
    infer_schema: bool = False,
    schema: StructType | str | None = None,
    drop_malformed: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files, directories or wildcards.

    Without ``schema`` or ``infer_schema`` every column is a string, named by the
    header or ``_c0``, ``_c1``, ... without one. ``infer_schema`` samples the data in an
    extra pass, so large recurring loads should declare a ``schema`` instead.
    """
    if not drop_malformed:
        return _reader(spark, header, infer_schema, schema, options).csv(path)
    if schema is None:
        schema = _reader(spark, header, infer_schema, None, options).csv(path).schema
    elif isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    names = [f.name for f in schema.fields]
    flagged = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    raw = (
        _reader(spark, header, False, flagged, options)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
    )
    whole = F.length(F.concat_ws("\u0001", *[F.col(f"`{c}`").cast("string") for c in names])) >= 0
    return raw.where(F.col(CORRUPT_COLUMN).isNull() & whole).select(*[F.col(f"`{c}`") for c in names])
