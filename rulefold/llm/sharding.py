"""A uniform shuffle of a corpus into shards of exact sizes.

A communication matrix says how many rows each input partition sends to each shard. Its
entries are drawn from the hypergeometric distribution, as if all rows had been shuffled
at once, so each partition can deal its rows out by itself. After the exchange each shard
is permuted again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from rulefold.session import broadcast_if_bounded, reliable_checkpoint

SHARDS = 8
SEED = 17
#: Rows, and bytes of text, that one task permutes after the exchange.
BLOCK_ROWS = 65_536
BLOCK_BYTES = 64 * 1024 * 1024


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement from ``good`` and ``bad`` ones are good.

    The chances are summed up within 12 standard deviations and 40 rows of the mean; what lies
    beyond is less likely than a double can tell from zero. Any number of rows will do.
    """
    total = good + bad
    if not (n and good):
        return 0
    mean = n * (good / total)
    reach = 40 + 12 * (mean * (bad / total) * ((total - n) / max(total - 1, 1))) ** 0.5
    k = np.arange(max(0, n - bad, int(mean - reach)), min(n, good, int(mean + reach)) + 1)
    up = k[:-1].astype(np.float64)
    log = np.concatenate(([0.0], np.cumsum(np.log((good - up) / (up + 1)) + np.log((n - up) / (bad - n + up + 1)))))
    chances = np.cumsum(np.exp(log - log.max()))
    return int(k[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, for shards whose sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(counts)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(counts), shards), np.int64)
    for p, n in enumerate(counts):
        open_rows = sum(left)
        for s in range(shards):
            open_rows -= left[s]
            matrix[p, s] = hypergeometric(rng, left[s], open_rows, n)
            n -= int(matrix[p, s])
            left[s] -= int(matrix[p, s])
    return matrix


def shuffle_into_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal all rows into ``shards`` shards at random, each order of the rows equally likely.

    Returns ``document``, a struct of the row's columns whatever they are, the ``shard``
    from 0, and the ``slot``, its place in the shard, gapless from 0. Shard sizes differ by
    one at most. Nothing in a row decides its place: NULLs, repeated rows and long texts
    are dealt like all others, and an empty table gives an empty result. The same seed and
    the same input partitions give the same shuffle.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    rows = reliable_checkpoint(documents.select(F.struct(*columns).alias("document"), F.monotonically_increasing_id().alias("row")))
    texts = [F.coalesce(F.octet_length(F.col("document").getField(f.name)), F.lit(0)) for f in documents.schema if isinstance(f.dataType, StringType | BinaryType)]
    size = F.sum(sum(texts, F.lit(0)).cast("long"))
    parts_found = rows.groupBy(F.shiftright("row", 33).alias("part")).agg(F.count("*").alias("n"), size.alias("bytes")).collect()
    sizes = {r["part"]: r["n"] for r in parts_found}
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication_matrix([sizes[p] for p in parts], shards, seed)))
    dealt: dict[int, np.ndarray] = {}

    @F.pandas_udf("int")
    def shard(row: pd.Series) -> pd.Series:
        part, index = row.to_numpy() >> 33, row.to_numpy() & (2**33 - 1)
        out = np.zeros(len(row), np.int32)
        for p in np.unique(part).tolist():
            if p not in dealt:
                dealt.clear()
                dealt[p] = np.random.default_rng((seed, p)).permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[p]))
            out[part == p] = dealt[p][index[part == p]]
        return pd.Series(out)

    blocks = 1 + max(sum(sizes.values()) // BLOCK_ROWS, sum(r["bytes"] for r in parts_found) // BLOCK_BYTES) // shards
    key = F.xxhash64(F.lit(seed), "row")
    placed = rows.withColumn("shard", shard("row")).withColumn("key", key).withColumn("block", F.pmod("key", F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("key", "row")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1).join(broadcast_if_bounded(starts), ["shard", "block"])
        .select("document", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    dealt = shuffle_into_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    text = F.coalesce("document.text", F.lit(""))
    return dealt.select(
        "document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
