"""Removal of passages that already occurred earlier in the corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Documents are
grouped into pieces of neighbouring ids. Each piece sends its distinct hashes, packed
by hash bucket, to the tasks that count them; these answer which of them an earlier
piece holds, one bit for each. The piece then merges its repeated windows into maximal
intervals and cuts them out. So a window costs eight bytes of shuffle whatever its
passage's number of copies, and no task holds more than one piece or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import in_small_batches
from rulefold.llm.words import Words, covered, runs, second_hash, spans_hash, text_slices

WINDOW_WORDS = 20
#: Text bytes of one piece; a task holds some twenty times as much in arrays.
PIECE_BYTES = 8 * 1024 * 1024

RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"


def id_pieces(documents: DataFrame) -> tuple[Column, int]:
    """A column that numbers ranges of neighbouring doc_ids, and the number of ranges."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // PIECE_BYTES
    bounds = documents.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    edges = np.unique(np.array(bounds or [], np.float64))

    @F.pandas_udf("int")
    def piece(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, doc_id.to_numpy(np.float64, na_value=-np.inf), "right").astype(np.int32))

    return piece("doc_id"), len(edges) + 1


def _hashed(texts: pa.ChunkedArray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: row and first word in it, two hashes; and each row's number of words."""
    found, counts = [], []
    for at, to in text_slices(texts):
        words = Words(texts[at:to])
        first, end, row = words.windows(window)
        h = words.hashes()
        found.append((row + at, first - words.rows[row], spans_hash(h, first, end), second_hash(h, first, end)))
        counts.append(np.diff(words.rows))
    if not found:
        return *(np.zeros(0, np.int64),) * 2, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, np.int64)
    return *map(np.concatenate, zip(*found)), np.concatenate(counts)


def _distinct(h: np.ndarray, other: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ordered by bucket, the buckets' bounds, each window's place among them, and first windows."""
    unique, first, inverse = np.unique(h, return_index=True, return_inverse=True)
    bucket = ((other[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return unique[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), place[inverse], first[order]


def _in_order(piece: pa.Table) -> pa.Table:
    return piece.take(pc.sort_indices(piece, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))


def _sender(window: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(piece: pa.Table) -> pa.Table:
        _, _, h, other, _ = _hashed(piece["text"], window)
        unique, bounds, _, _ = _distinct(h, other, buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "piece": pa.array(np.full(len(full), piece["piece"][0].as_py(), np.int32)),
            "bucket": pa.array(full.astype(np.int32)),
            "hashes": pa.array([unique[bounds[b] : bounds[b + 1]].tobytes() for b in full], pa.binary()),
        })

    return send


def _seen_earlier(bucket: pa.Table) -> pa.Table:
    """For each piece, a bit for each of its hashes: does a piece before it hold the same?"""
    bucket = bucket.sort_by("piece")
    packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in bucket["hashes"]]
    every = np.concatenate(packed)
    order = np.argsort(every, kind="stable")
    again = np.zeros(len(every), bool)
    again[order[1:]] = every[order[1:]] == every[order[:-1]]
    ends = np.cumsum([len(x) for x in packed])
    bits = [np.packbits(x).tobytes() for x in np.split(again, ends[:-1])]
    return pa.table({"piece": bucket["piece"], "bucket": bucket["bucket"], "seen": pa.array(bits, pa.binary())})


def _cutter(window: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(piece: pa.Table, answers: pa.Table) -> pa.Table:
        piece = _in_order(piece)
        row, start, h, other, counts = _hashed(piece["text"], window)
        unique, bounds, place, first = _distinct(h, other, buckets)
        seen = np.zeros(len(unique), bool)
        for b, bits in zip(answers["bucket"].to_pylist(), answers["seen"]):
            n = bounds[b + 1] - bounds[b]
            seen[bounds[b] : bounds[b + 1]] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=n)
        repeated = seen[place] | (first[place] != np.arange(len(h)))
        before = np.concatenate(([0], np.cumsum(counts)))
        at = before[row[repeated]] + start[repeated]
        gone = covered(at, at + window, before[-1])
        spans, kept = [], []
        for r, text in enumerate(piece["text"].cast(pa.binary())):
            words = (text.as_py() or b"").split()
            mask = gone[before[r] : before[r + 1]]
            spans.append([{"start": a, "end": b} for a, b in runs(mask)] if mask.any() else [])
            kept.append(b" ".join(compress(words, ~mask) if spans[-1] else words))
        sums = np.concatenate(([0], np.cumsum(gone)))
        return pa.table({
            "doc_id": piece["doc_id"].cast(pa.int64()), "n_words": pa.array(counts.astype(np.int64)),
            "n_removed": pa.array(sums[before[1:]] - sums[before[:-1]]),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut out every word covered by a window of words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` or the same document and an earlier word; windows
    are judged on the texts as given, not on what is left of them. Words are runs of
    characters other than ASCII white space. Returns ``doc_id``, ``n_words``, ``n_removed``,
    the ``removed`` word intervals (maximal, end exclusive) and ``kept_text``, the other
    words joined by single spaces. Windows are equal if two hashes agree, of 64 bits and
    of as many more as number the buckets, which grow with the corpus.

    A NULL or empty text has no words; a text shorter than the window loses none. Rows
    with a NULL id come first, and rows that share an id are ordered by their text, so of
    repeated rows one stays whole. An empty table gives an empty result. Only ``doc_id``
    and ``text`` are read; other columns are ignored whatever their names.
    """
    documents = in_small_batches(documents).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    piece, buckets = id_pieces(documents)
    pieces = documents.withColumn("piece", piece)
    sent = pieces.groupBy("piece").applyInArrow(_sender(window, buckets), "piece int, bucket int, hashes binary")
    seen = sent.groupBy("bucket").applyInArrow(_seen_earlier, "piece int, bucket int, seen binary")
    return pieces.groupBy("piece").cogroup(seen.groupBy("piece")).applyInArrow(_cutter(window, buckets), RESULT)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document by passage deduplication, and a digest of what is left."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
