"""Equi-joins whose keys may be NULL, where NULL equals NULL.

Natural keys such as (country, province, county) hold NULLs for coarser regions; a
plain equi-join would drop those rows. ``<=>`` keeps them while remaining an
equi-join, so Spark still plans a hash or sort-merge join on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` with NULL-safe equality; the result keeps ``left``'s key columns once.

    ``right`` may carry a broadcast hint; the join keeps it.
    """
    renamed = right.select(
        *[right[c].alias(f"__r_{c}") for c in on], *[right[c] for c in right.columns if c not in on]
    )
    cond = None
    for c in on:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])
