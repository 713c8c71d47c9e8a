"""Token ids of a corpus in ORC files that can be read in parallel and searched by document.

ORC suits token ids: it packs integers by run length, keeps the least and greatest
document id of each stripe and row group, and has Bloom filters on them. So a reader of a
few documents skips all other stripes, and a reader of everything splits files by stripe.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulefold.llm.frames import in_small_batches
from rulefold.llm.words import SLICE_BYTES, SPACE, SpanEncoder, text_slices
from rulefold.session import broadcast_if_bounded, work_dir

END_ID = 2
#: Different words whose ids a worker remembers.
REMEMBERED = 1_200_000
#: Text bytes of one file.
FILE_BYTES = 16 * 1024 * 1024
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(8 * 1024 * 1024),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

TOKENS = "doc_id long, file_start long, n_tokens int, ids array<int>"


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where white space follows a letter or sign: no token of a byte-level vocabulary spans them.

    Only white space joins white space in such a token, so the byte before must not end a
    white-space character itself; accented Latin letters, led by byte C3, never do.
    """
    solid = ((data > 0x20) & (data < 0x7F)) | np.concatenate(([False], data[:-1] == 0xC3))
    return np.flatnonzero(SPACE[data[1:]] & solid[:-1]) + 1


@cache
def word_encoder(tokenizer_file: str) -> tuple[SpanEncoder, re.Pattern | None]:
    """Encodes words with a byte-level tokenizer file, loaded once in each worker; with its special strings."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocabulary = tokenizer.get_vocab()
    # A byte-level token is written with one character for each byte.
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    width[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(words: list[str]) -> list[list[int]]:
        """Words from white space to a plain sign stay apart when joined, so one call encodes them all."""
        apart = [w[0] in " \t\n\v\f\r" and "!" <= w[-1] <= "~" for w in words]
        ids = tokenizer.encode("".join(compress(words, apart)), add_special_tokens=False).ids
        ends = np.cumsum([len(w.encode()) for w in compress(words, apart)], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(width[ids]), ends).tolist()
        joined = iter([ids[a:b] for a, b in zip([0, *(c + 1 for c in cuts)], [c + 1 for c in cuts])])
        single = iter(tokenizer.encode_batch_fast([w for w, a in zip(words, apart) if not a], add_special_tokens=False))
        return [next(joined) if a else next(single).ids for a in apart]

    special = [re.escape(token.content.encode()) for token in tokenizer.get_added_tokens_decoder().values()]
    return SpanEncoder(encode, REMEMBERED), re.compile(b"|".join(sorted(special, key=len, reverse=True))) if special else None


def encode_texts(texts: pa.Array, words: SpanEncoder, special: re.Pattern | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and each text's bounds; each different word is encoded once.

    A ``special`` string is a word of its own.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    first = np.zeros(len(data) + 1, bool)
    first[_cuts(data)] = first[offsets] = True
    for found in special.finditer(data) if special else ():
        if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end()):  # within one text
            first[found.start() : found.end()] = False
            first[[found.start(), found.end()]] = True
    start = np.flatnonzero(first[:-1])
    ids, ends = words(data, start, np.append(start[1:], len(data)))
    return ids, ends[np.searchsorted(start, offsets)]


def _encoder(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        (words, special), before = word_encoder(path), 0
        for batch in batches:
            for at, to in text_slices(batch["text"], 4 * SLICE_BYTES):
                ids, bounds = encode_texts(batch["text"].slice(at, to - at), words, special)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(at, to - at), "file_start": pa.array(before + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds).astype(np.int32)), "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                })
                before += int(bounds[-1])

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every document and write its ids, with ``end_id`` after each, in ascending doc_id order.

    Files are numbered in that order (column ``file``); ``file_start`` counts the ids before
    a document in its file. A NULL or empty text yields just the end id. Rows with a NULL
    doc_id come first and rows that share one stay neighbours, ordered by text; an empty
    table gives no rows. Strings of special tokens in a text get their
    own ids, as the tokenizers library gives them by default. Only
    ``doc_id`` and ``text`` are read.
    """
    rows = in_small_batches(documents).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    files = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(_encoder(tokenizer_file, end_id), TOKENS).withColumn("file", F.spark_partition_id())
    tokens.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents' ids back with ``start``, the ids of all documents before each.

    With ``doc_ids`` only those documents are read: stripes and row groups whose statistics
    or Bloom filters exclude them are skipped. The places are exact all the same, for they
    come from the columns that number the files.
    """
    tokens = spark.read.orc(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tokens.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        tokens = tokens.where(F.col("doc_id").isin(doc_ids))
    return tokens.join(broadcast_if_bounded(sizes), "file").select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), F.col("n_tokens").cast("long"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, bounds = ids.values.to_numpy(zero_copy_only=False).astype("<u4").view(np.uint8), ids.offsets.to_numpy() * 4
        crc = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and check them: each document's place, length and checksum as read back."""
    path = work_dir(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
