"""Quality rules for documents, among them how much of a text its host repeats on other pages.

Lines that many different documents of one host carry are navigation, notices and other
boilerplate. They are counted by hash and removed, and a document of which little is left
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import in_small_batches
from rulefold.llm.words import SPACE, Words, covered, spans_hash, text_slices
from rulefold.session import broadcast_if_bounded, reliable_checkpoint

#: A line is boilerplate if more different texts of its host hold it, however many the host has.
LINE_DOCUMENTS = 20
#: A document is depleted if boilerplate makes up more than this share of its words.
DEPLETED_SHARE = 0.5

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

LINES = "host string, content long, lines array<struct<line:long,number:int>>"
MEASURES = """doc_id long, text string, n_left long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
n_repeat_words long"""


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _lines(words: Words) -> tuple[np.ndarray, ...]:
    """Each line that is not blank: its row, its number in the text, its first byte and end, its first word and end."""
    data = words.data
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((words.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[np.maximum(ends - 1, 0)] == 10, ends - 1, ends)
    low, high = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    full = high > low
    starts, ends, low, high = starts[full], ends[full], low[full], high[full]
    owner = np.searchsorted(words.offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, words.offsets)[owner]
    return owner, number, starts, ends, low, high


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """The columns of ``MEASURES`` that need only the text as given."""
    words = Words(texts)
    data, rows = words.data, words.rows

    first, end, row = words.windows(REPEAT_WINDOW)
    _, place, count = np.unique(spans_hash(words.hashes(), first, end) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    twice = count[place] > 1

    owner, _, starts, ends, _, _ = _lines(words)
    raw = spans_hash(data.astype(np.uint64) + np.uint64(1), starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(raw), bool)
    again[np.unique(raw, return_index=True)[1]] = False
    return {
        "n_words": pa.array(np.diff(rows)),
        "word_chars": pa.array(_per_row(~SPACE[data] & ((data & 0xC0) != 0x80), words.offsets)),
        "n_symbols": pa.array(_per_row(SYMBOLS[data], words.offsets)),
        "n_dup_lines": pa.array(_per_row(again, np.searchsorted(owner, np.arange(len(rows))))),
        "n_repeat_words": pa.array(_per_row(covered(first[twice], end[twice], len(words)), rows)),
    }


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and number of each line of each text."""
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            part = batch.slice(at, to - at)
            words = Words(part["text"], fold_case=True)
            owner, number, _, _, low, high = _lines(words)
            held = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32))
            lines = pa.StructArray.from_arrays([pa.array(spans_hash(words.hashes(), low, high).view(np.int64)), pa.array(number.astype(np.int32))], ["line", "number"])
            yield pa.record_batch([part["host"], part["content"], pa.ListArray.from_arrays(held, lines)], ["host", "content", "lines"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines numbered in ``removed``, and the measures of the text as given."""
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            part = batch.slice(at, to - at)
            texts = part["text"].to_pylist()
            for i, removed in enumerate(part["removed"].to_pylist()):
                if removed:
                    drop = set(removed)
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in drop)
            left = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "text": left, "n_left": pa.array(np.diff(Words(left).rows))} | measure(part["text"]))


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measure each document, remove its boilerplate lines and decide whether to keep it.

    Lines are compared without regard to case and white space. A line is boilerplate when
    more than ``LINE_DOCUMENTS`` different texts of one host hold it; exact copies of a
    text count once, so copies do not condemn each other. ``text`` is what is left without these lines, ``n_boilerplate`` the number
    of words that went with them; the other measures are those of the text as given.
    ``kept`` is false for a text that fails the base rules as given (under ``MIN_WORDS``
    words, or over ``MAX_REPEAT_PERCENT`` percent of the words in repeated windows) and
    for one that loses more than ``DEPLETED_SHARE`` of its words with the boilerplate.

    Words are runs of characters other than ASCII white space. A NULL or empty text has
    none, stays as it is and is rejected. NULL hosts are one host. Repeated rows are judged
    alike and all returned. Only ``doc_id``, ``text`` and the host column are read.
    """
    rows = in_small_batches(documents).select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("content"), F.col("text").cast("string"),
    )
    hashed = reliable_checkpoint(rows.select("host", "content", "text").mapInArrow(_hashed, LINES))
    lines = hashed.select("host", "content", F.inline("lines"))
    common = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > LINE_DOCUMENTS).select("host", "line")
    boilerplate = lines.join(broadcast_if_bounded(reliable_checkpoint(common)), ["host", "line"], "left_semi")
    removed = reliable_checkpoint(boilerplate.groupBy("host", "content").agg(F.collect_set("number").alias("removed")))
    found = rows.join(broadcast_if_bounded(removed), ["host", "content"], "left").select("doc_id", "text", "removed")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return found.mapInArrow(_cleaned, MEASURES).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("n_left") >= (1 - DEPLETED_SHARE) * F.col("n_words"))).alias("kept"), (F.col("n_words") - F.col("n_left")).alias("n_boilerplate"), "text",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and the decision to keep it."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text")
