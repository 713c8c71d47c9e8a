"""A sparse document-term matrix of a corpus: one dictionary of all words, and the counts in shards.

A shard holds some megabytes of text as compressed sparse rows. Its words are numbered
within the shard first, so a word crosses the network once for each shard that holds it,
however often it occurs there. Words travel in lists, one for each bucket of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rulefold.llm.frames import with_text
from rulefold.llm.words import bytes_hash, text_slices
from rulefold.session import work_dir

#: Text that makes up one shard; a longer document has its own.
SHARD_BYTES = 4 * 1024 * 1024
#: Parquet is written and read by row groups and looks at their size every 100 rows; a row here is a
#: whole shard, so each is looked at, and memory holds a few shards however many a file has.
SHARD_FILE_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024, "parquet.page.size.row.check.min": 1}

CODED = "shard long, bucket int, word_ids array<int>, first_new int, new_words array<string>"
CODED_NAMES = ["shard", "bucket", "word_ids", "first_new", "new_words"]


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words, and for each text its row of word numbers and counts, as compressed sparse rows."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, row = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    coded, row = words.filter(full).dictionary_encode(), row.filter(full).to_numpy().astype(np.int64)
    n = max(len(coded.dictionary), 1)
    pairs, counts = np.unique(row * n + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, np.searchsorted(pairs // n, np.arange(len(texts) + 1)), pairs % n, counts


def _by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of different words that puts those of each bucket together, and where each bucket begins."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    bucket = bytes_hash(data, offsets[:-1], offsets[1:]) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _shards(shard_bytes: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut texts into shards whose words have numbers of their own, ascending from bucket to bucket."""

    def shard(name: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        words, starts, codes, counts = _count_words(table["text"].combine_chunks())
        order, bounds = _by_bucket(words, buckets) if len(words) else (np.zeros(0, np.int64), np.zeros(buckets + 1, np.int64))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        lists = {
            "documents": table["document"].combine_chunks(), "starts": pa.array(starts, pa.int32()), "codes": pa.array(rank[codes], pa.int32()),
            "counts": pa.array(counts, pa.int32()), "words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.take(pa.array(order))),
        }
        whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists.values()]
        return pa.RecordBatch.from_arrays([pa.array([name]), *whole], ["shard", *lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size, waiting = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for at, to in text_slices(batch["text"], shard_bytes):
                part = batch.slice(at, to - at)
                waiting.append(part)
                size += part["text"].nbytes
                if size >= shard_bytes:
                    yield shard(name, waiting)
                    name, size, waiting = name + 1, 0, []
        if waiting:
            yield shard(name, waiting)

    return run


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each bucket as they first come; lists arrive sorted by bucket and shard."""
    bucket, known = None, {}
    for batch in batches:
        owners = batch["bucket"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(batch)]
        for at, to in zip(edges, edges[1:]):
            if to > at and owners[at] != bucket:
                bucket, known = owners[at], {}
            part, before = batch.slice(at, to - at), len(known)
            coded = part["words"].flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int32, len(words))
            new = coded.dictionary.filter(pa.array(ids >= before))
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(part["words"]).to_numpy())))
            yield pa.RecordBatch.from_arrays([
                part["shard"], part["bucket"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[coded.indices.to_numpy()])),
                pa.array(np.full(to - at, before, np.int32)), pa.ListArray.from_arrays(pa.array([0] + [len(new)] * (to - at), pa.int32()), new),
            ], CODED_NAMES)


def _renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards with the word numbers of the dictionary, ascending in each row."""
    for batch in batches:
        for i in range(len(batch)):
            one = batch.slice(i, 1)
            starts, codes, counts = (one[c].flatten().to_numpy() for c in ("starts", "codes", "counts"))
            coded = one["coded"].flatten()
            sizes = pc.list_value_length(coded.field("word_ids")).to_numpy()
            bucket = np.repeat(coded.field("bucket").to_numpy().astype(np.int64), sizes)
            words = ((bucket << 32) + coded.field("word_ids").flatten().to_numpy())[codes]
            order = np.lexsort((words, np.repeat(np.arange(len(starts) - 1), np.diff(starts))))
            bounds = pa.array([0, len(order)], pa.int32())
            word, count = (pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (words, counts))
            total = pa.array(np.diff(np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[starts]))
            totals = pa.ListArray.from_arrays(pa.array([0, len(total)], pa.int32()), total)
            yield pa.RecordBatch.from_arrays([one["shard"], one["documents"], one["starts"], word, count, totals], ["shard", "documents", "starts", "words", "counts", "totals"])


def term_matrix(documents: DataFrame, keep: list[str], shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of a table of documents, and its dictionary (``word``, ``word_id``).

    Each row of the matrix is a shard in compressed sparse rows: ``documents``, an array of
    structs of the columns named in ``keep``; ``starts``, where each document's entries
    begin, with the end of the last; ``words`` and ``counts``, the word ids of each
    document, ascending, and how often it holds them; ``totals``, the sum of each document's
    counts. Ids are unique but leave gaps.

    Words are runs of characters other than ASCII white space, case kept. A NULL or empty
    text is a document without entries; repeated rows are documents of their own. An empty
    table has neither shards nor words. There are as many buckets of words as shuffle
    partitions; a task holds the different words of one bucket.
    """
    spark = documents.sparkSession
    texts = with_text(documents, keep)
    rows = StructField("documents", ArrayType(texts.schema["document"].dataType))
    shard, arrays = StructType.fromDDL("shard long"), StructType.fromDDL("starts array<int>, codes array<int>, counts array<int>, words array<array<string>>")
    path = work_dir(spark, "term_matrix")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.mapInArrow(_shards(shard_bytes, buckets), StructType([*shard, rows, *arrays])).write.options(**SHARD_FILE_OPTIONS).parquet(path)
    shards = spark.read.parquet(path)

    held = shards.select("shard", F.posexplode("words").alias("bucket", "words")).where(F.size("words") > 0)
    coded = held.repartition("bucket").sortWithinPartitions("bucket", "shard").mapInArrow(_number_words, CODED)
    new = coded.select("bucket", "first_new", F.posexplode("new_words").alias("place", "word"))
    dictionary = new.select("word", (F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("first_new") + F.col("place")).alias("word_id"))
    lists = coded.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("bucket", "word_ids"))).alias("coded"))
    entries = StructType.fromDDL("starts array<int>, words array<long>, counts array<int>, totals array<long>")
    matrix = shards.drop("words").join(lists, "shard", "left").mapInArrow(_renumbered, StructType([*shard, rows, *entries]))
    return matrix, dictionary


def word_totals(matrix: DataFrame) -> DataFrame:
    """For each ``document`` of a matrix its row sum ``n_words`` and its number of entries ``n_distinct``."""
    each = matrix.select(F.posexplode("documents").alias("row", "document"), "starts", "totals")
    distinct = F.get("starts", F.col("row") + 1) - F.get("starts", F.col("row"))
    return each.select("document", F.get("totals", F.col("row")).alias("n_words"), distinct.cast("long").alias("n_distinct"))
