"""Search for benchmark passages in a corpus by winnowed fingerprints.

Every k-gram of words is hashed, and of each run of consecutive k-grams only the least
hash is kept. Two texts that share ``WINDOW_WORDS`` words share such a run, hence its
least hash, so no long enough passage can slip through. Where a document's fingerprint
equals one of the benchmark's, the windows around it are compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import with_text
from rulefold.llm.words import NOT_ALNUM, Words, covered, runs, spans_hash, text_slices
from rulefold.session import reliable_checkpoint

WINDOW_WORDS = 10
KGRAM_WORDS = 5
#: Benchmark text that one pass over the documents takes along; more text means more passes.
BENCHMARK_BYTES = 16 * 1024 * 1024

FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


class Index(NamedTuple):
    """Of the benchmark windows of one length: fingerprints, sorted window hashes and their items."""

    length: int
    fingerprints: np.ndarray
    windows: np.ndarray
    items: np.ndarray


def winnow(words: Words, h: np.ndarray, k: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the k-grams that have the least hash in some run of k-grams of one text."""
    first, end, row = words.windows(k)
    grams = spans_hash(h, first, end)
    if run == 1 or not len(grams):
        return first, grams
    n = len(grams) - run + 1
    if n <= 0:
        return first[:0], grams[:0]
    least = grams[:n].copy()
    for i in range(1, run):
        np.minimum(least, grams[i : i + n], out=least)
    whole = row[:n] == row[run - 1 :]
    chosen = np.zeros(len(grams), bool)
    for i in range(run):
        chosen[i : i + n] |= whole & (grams[i : i + n] == least)
    return first[chosen], grams[chosen]


def _gram(length: int) -> int:
    return min(KGRAM_WORDS, length)


def build_index(texts: pa.Array, names: list[str], window: int) -> list[Index]:
    """Windows of benchmark items by length; an item shorter than the window is one window of its own."""
    words = Words(texts, NOT_ALNUM, fold_case=True)
    h, names = words.hashes(), np.array(names, object)
    first, end, row = words.windows(window, short_whole=True)
    whole = spans_hash(h, first, end)
    index = []
    for length in np.unique(end - first).tolist():
        mine = np.flatnonzero(end - first == length)
        order = mine[np.argsort(whole[mine], kind="stable")]
        k = _gram(length)
        starts = np.unique((first[mine][:, None] + np.arange(length - k + 1)).ravel())
        prints = np.unique(spans_hash(h, starts, starts + k))
        index.append(Index(length, prints, whole[order], names[row[order]]))
    return index


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table that is not empty."""
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def search(texts: pa.ChunkedArray, index: list[Index]) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """For each text: its number of words, which of them are hit, and the items found."""
    words = Words(texts, NOT_ALNUM, fold_case=True)
    h = words.hashes()
    hit = np.zeros(len(words), bool)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for length, prints, windows, names in index:
        k = _gram(length)
        first, grams = winnow(words, h, k, length - k + 1)
        seeds = first[_among(grams, prints)]
        if not len(seeds):
            continue
        starts = np.unique((seeds[:, None] - np.arange(length - k + 1)).ravel())
        row = np.searchsorted(words.rows, starts, "right") - 1
        inside = (starts >= 0) & (starts + length <= words.rows[np.minimum(row + 1, len(texts))])
        starts, row = starts[inside], row[inside]
        whole = spans_hash(h, starts, starts + length)
        same = _among(whole, windows)
        starts, row, whole = starts[same], row[same], whole[same]
        hit |= covered(starts, starts + length, len(words))
        low, high = np.searchsorted(windows, whole), np.searchsorted(windows, whole, "right")
        for r, a, b in zip(row.tolist(), low.tolist(), high.tolist()):
            items[r].update(names[a:b])
    return np.diff(words.rows), np.split(hit, words.rows[1:-1]), items


def _scanner(index: list[Index], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text"]):
                part = batch.slice(at, to - at)
                counts, hit, items = search(part["text"], index)
                spans = []
                for mask, old in zip(hit, part["hits"].to_pylist()):
                    for span in old:
                        mask[span["start"] : span["end"]] = True
                    spans.append([{"start": a, "end": b} for a, b in runs(mask)] if mask.any() else [])
                names = [sorted(new.union(old)) for new, old in zip(items, part["items"].to_pylist())]
                yield pa.record_batch([part["document"], part["text"], pa.array(counts), *(pa.array(x, schema.field(n).type) for x, n in ((spans, "hits"), (names, "items")))], schema=pa.schema([part.schema.field("document"), part.schema.field("text"), schema.field("n_words"), schema.field("hits"), schema.field("items")]))

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of each document that lie in a passage shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
    A passage is ``window`` consecutive words of an item (``item_id``, ``text``); an item
    with fewer words counts as one passage. Returns ``document``, a struct of the columns
    named in ``keep``, with ``n_words``, the ``hits`` as maximal word intervals (end
    exclusive) and ``items``, the sorted ids of the items found, as strings.

    A NULL text has no words. Items without words are never found; those without an id
    are found under an empty one. Repeated rows of either side are judged alike, and an
    empty benchmark hits nothing. The benchmark is read in parts of bounded size, each
    sent to all tasks for one pass; a document is never sent anywhere.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    found = with_text(documents, keep).select(
        "document", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()
        index = build_index(pa.array(rows["text"], pa.string()), rows["item_id"].tolist(), window)
        if part:
            found = reliable_checkpoint(found)
        found = found.mapInArrow(_scanner(index, schema), found.schema)
    return found.drop("text")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits", "items",
    )
