"""Removal of lines that repeat an earlier line of the corpus, give or take one character.

Equal lines meet by hash. Lines one edit apart meet in their deletion neighbourhoods: each
line is keyed by what is left of it without each of its characters. Two lines that differ in
one character leave the same rest at the same place, and a line with one character more
leaves the other line itself. That is one key per character, so only lines that can have a
partner write them: one edit leaves the first or the second half of a line as it was, and a
line whose halves are like no other's is out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import in_small_batches
from rulefold.llm.words import BYTE_CODES, Words, mix, second_hash, spans_hash, text_slices
from rulefold.session import broadcast_if_bounded, reliable_checkpoint

LINES = "doc_id long, content long, line int, hash1 long, hash2 long, halves array<long>"
VARIANTS = "doc_id long, line int, cut int, variant long"
_BASE = 0x9E3779B97F4A7C15


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line that is not blank: its number in the text, its hashes and the keys of its halves."""
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            part = batch.slice(at, to - at)
            words = Words(part["text"])
            data, offsets = words.data, words.offsets
            breaks = np.flatnonzero(data == 10)
            owner = np.repeat(np.arange(len(part)), np.bincount(np.searchsorted(offsets, breaks, "right") - 1, minlength=len(part)) + 1)
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            last = np.append(owner[1:] != owner[:-1], True)
            end = np.empty(len(owner), np.int64)
            end[last], end[~last] = offsets[1:], breaks
            start = np.concatenate(([0], end[:-1] + ~last[:-1]))
            full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
            owner, number, start, end = owner[full], number[full], start[full], end[full]

            chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            low, high = np.searchsorted(chars, start), np.searchsorted(chars, end)
            size = high - low
            codes = BYTE_CODES[data]
            keys = []
            # A partner has as many characters, or one more or less; the shorter length sets the half.
            for short in (size, size - 1):
                for a, b in ((low, low + short // 2), (high - short // 2, high)):
                    keys.append(mix(spans_hash(codes, chars[a], chars[b]) + (2 * short + len(keys) % 2).astype(np.uint64) * np.uint64(_BASE)))
            halves = np.stack(keys, 1).ravel().view(np.int64)
            bounds = 4 * np.arange(len(size) + 1, dtype=np.int32)
            yield pa.record_batch([
                part["doc_id"].take(pa.array(owner)), part["content"].take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(spans_hash(codes, start, end).view(np.int64)),
                pa.array(second_hash(codes, start, end).view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(halves)),
            ], ["doc_id", "content", "line", "hash1", "hash2", "halves"])


def deletion_variants(text: str) -> np.ndarray:
    """Hashes of the text itself and of the text without each of its characters."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    powers = np.full(len(chars), _BASE, np.uint64)
    powers[:1] = 1
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(chars + np.uint64(1)) * np.cumprod(powers))))
    return mix(np.concatenate((before[-1:], before[:-1] + (before[-1] - before[1:]) * np.uint64(pow(_BASE, -1, 2**64)))))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in text_slices(batch["text"], 256 * 1024):
            part = batch.slice(at, to - at)
            keys = [deletion_variants(x) for x in part["text"].to_pylist()]
            row = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            cut = np.concatenate([np.arange(-1, len(k) - 1, dtype=np.int32) for k in keys])
            yield pa.record_batch([part["doc_id"].take(row), part["line"].take(row), pa.array(cut), pa.array(np.concatenate(keys).view(np.int64))], ["doc_id", "line", "cut", "variant"])


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, which is split once."""
    for batch in batches:
        for i, (text, wanted) in enumerate(zip(batch["text"].to_pylist(), batch["lines"].to_pylist())):
            lines, row = text.split("\n"), pa.array(np.full(len(wanted), i))
            yield pa.record_batch([batch["doc_id"].take(row), pa.array(wanted, pa.int32()), pa.array([lines[k] for k in wanted], pa.string())], ["doc_id", "line", "text"])


def _near_repeats(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """First occurrences (``doc_id``, ``line``) of lines one edit away from an earlier line."""
    keyed = lines.select("hash1", F.explode("halves").alias("half"))
    shared = keyed.groupBy("half").agg(F.min("hash1").alias("one"), F.max("hash1").alias("other")).where("one != other").select("half")
    suspects = reliable_checkpoint(keyed.join(broadcast_if_bounded(reliable_checkpoint(shared)), "half", "left_semi").select("hash1").distinct())
    firsts = lines.join(broadcast_if_bounded(suspects), "hash1", "left_semi").groupBy("hash1", "hash2").agg(F.min(F.struct("doc_id", "line", "content")).alias("first"))
    wanted = reliable_checkpoint(firsts.select("first.*").groupBy("doc_id", "content").agg(F.collect_list("line").alias("lines")))
    own = texts.join(broadcast_if_bounded(wanted), ["doc_id", "content"]).dropDuplicates(["doc_id", "content"])
    lines = reliable_checkpoint(own.select("doc_id", "text", "lines").mapInArrow(_picked, "doc_id long, line int, text string"))
    variants = reliable_checkpoint(lines.mapInArrow(_variants, VARIANTS))

    place = F.struct("doc_id", "line")
    cut = variants.where("cut >= 0")
    swapped = cut.groupBy("variant", "cut").agg(F.min(place).alias("one"), F.max(place).alias("last")).where("one != last").drop("last")
    swapped = cut.join(swapped, ["variant", "cut"]).select("one", place.alias("other"))
    longer = cut.select("variant", place.alias("one")).join(variants.where("cut < 0").select("variant", place.alias("other")), "variant").select("one", "other")
    pairs = swapped.union(longer).where("one != other").select(F.least("one", "other").alias("earlier"), F.greatest("one", "other").alias("later")).distinct()
    side = lambda name: lines.select(place.alias(name), F.col("text").alias(f"{name}_text"))
    alike = pairs.join(side("earlier"), "earlier").join(side("later"), "later").where(F.levenshtein("earlier_text", "later_text", 1) >= 0)
    return alike.select("later.*").distinct()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, gone = [], [], []
        for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
            lines = (text or "").split("\n")
            counts.append(len(lines) if text else 0)
            drop = set(removed or ())
            gone.append(len(drop))
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text)
        yield pa.record_batch([batch["document"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())], ["document", "n_lines", "n_removed", "text"])


def remove_repeated_lines(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Drop every line that an earlier line equals, or differs from by one inserted, deleted or replaced character.

    Earlier means a smaller ``doc_id`` or the same document and a smaller line number. Lines
    are judged on the texts as given, so a line also goes if its earlier partner does: of
    numbered lines such as log entries, the first stays. Blank lines stay. Lines end at line
    feeds. Returns ``document``, a struct of the columns named in ``keep``, with
    ``n_lines``, ``n_removed`` and the remaining ``text``.

    A NULL text stays NULL and has no lines. Rows with a NULL doc_id come first. Repeated
    rows, equal in id and text, count as one document and keep the same lines. An empty
    table gives an empty result.
    """
    texts = in_small_batches(documents).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("content"))
    # Joins skip NULL ids, so they get the least number here.
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    lines = reliable_checkpoint(texts.mapInArrow(_lines, LINES))
    near = reliable_checkpoint(_near_repeats(lines, texts))
    repeated = lines.groupBy("hash1", "hash2").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = lines.join(broadcast_if_bounded(reliable_checkpoint(repeated)), ["hash1", "hash2"]).where("struct(doc_id, line) != first")
    gone = again.select("doc_id", "content", "line").union(lines.join(broadcast_if_bounded(near), ["doc_id", "line"]).select("doc_id", "content", "line"))
    removed = reliable_checkpoint(gone.groupBy("doc_id", "content").agg(F.collect_set("line").alias("removed")))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.col("text").cast("string"), F.xxhash64("text").alias("content"),
    ).join(broadcast_if_bounded(removed), ["doc_id", "content"], "left").select("document", "text", "removed")
    schema = rows.select("document", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    return rows.mapInArrow(_without, schema)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"]).select("document.*", "n_lines", "n_removed", "text")
