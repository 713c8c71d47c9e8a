"""Projections that reshape records: renames, schema binding, casts, structs, audit columns and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.session import broadcast_if_bounded


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns only, renamed; all other columns are dropped."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name (case-insensitively) to a declared record type.

    Fails on the driver, before any job runs, when a declared field is missing. The
    result holds exactly the declared fields in declared order; values that do not
    fit the declared type become NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks declared fields: {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[by_lower[f.name.lower()]]
        c = F.col(src.name)
        if src.dataType != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Column *i* takes the name and type of field *i*; values that do not convert become NULL.

    Extra input columns are ignored; missing ones become typed NULLs.
    """
    cols = []
    for i, f in enumerate(schema.fields):
        c = F.col(df.columns[i]).try_cast(f.dataType) if i < len(df.columns) else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def case_variant_range(c: Column, value: str) -> Column | None:
    """A range holding every string whose lower case equals ``value``'s, or None.

    Apart from ASCII itself, three code points fold to text containing ASCII: the Kelvin
    sign (to ``k``), the long s (to ``s``) and the dotted capital I (to ``i`` plus a
    combining dot, never pure ASCII). So for an ASCII value without ``k`` and ``s``, every match has the
    value's length and, position by position, its upper- or lower-case character, and
    therefore lies between the upper- and lower-case forms in binary order. Unlike
    ``lower(c) = v``, this range reaches Parquet, whose statistics can skip row groups.
    """
    low = value.lower()
    if not value.isascii() or "k" in low or "s" in low:
        return None
    return (c >= F.lit(value.upper())) & (c <= F.lit(low))


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """Equality that ignores case only: no trimming, and NULL never matches."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.translate(F.lower(c), "ſ", "s") == F.lit(value.lower().replace("ſ", "s")), F.lit(False))


def filter_ignore_case(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Keep rows where every listed column equals its value ignoring case (AND).

    Where a value allows it, the range of its case variants is added as plain
    comparisons that the scan can use; the exact test still decides every row.
    """
    pred = F.lit(True)
    for c, v in conditions.items():
        bounds = case_variant_range(F.col(c), v)
        if bounds is not None:
            pred = pred & bounds
        pred = pred & equals_ignore_case(c, v)
    return df.where(pred)


def pack(df: DataFrame, keep: Sequence[str], structs: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Build nested records from flat columns: ``structs`` maps a record name to its fields."""
    return df.select(
        *keep,
        *[F.struct(*[v.alias(k) for k, v in fields.items()]).alias(name) for name, fields in structs.items()],
    )


def flatten(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Project nested fields (dotted paths) to flat, renamed columns."""
    return df.select(*[F.col(path).alias(name) for name, path in fields.items()])


def audit_columns(
    df: DataFrame,
    drop: Sequence[str] = (),
    tags: Mapping[str, str] | None = None,
    load_time: datetime | None = None,
    load_time_col: str = "last_update_dt",
) -> DataFrame:
    """Drop working columns, add constant tags and a load time.

    Pass one ``load_time`` to every output of a run so they all carry the same stamp;
    without it the stamp is ``current_timestamp()`` of this query.
    """
    out = df.drop(*drop)
    if tags:
        out = out.withColumns({k: F.lit(v) for k, v in tags.items()})
    ts = F.lit(load_time).cast("timestamp") if load_time is not None else F.current_timestamp()
    return out.withColumn(load_time_col, ts)


def lookup_with_default(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    value: str,
    default: str,
    out: str | None = None,
) -> DataFrame:
    """Left-join one value from a dimension by key, with a catch-all for NULL or unknown keys.

    The dimension is reduced to one row per key first, so the lookup never repeats or
    drops a row of ``df``. It is broadcast only after its size has been checked;
    otherwise the join shuffles.
    """
    out = out or value
    small = dim.groupBy(F.col(dim_key).alias("__k")).agg(F.min(value).alias("__v"))
    small = broadcast_if_bounded(small)
    joined = df.join(small, df[key] == small["__k"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__v"), F.lit(default))).drop("__k", "__v")
