"""Near-duplicate documents: MinHash bands propose, sequential Bayesian tests prune, full sets decide.

Documents with equal shingle sets are one class from the start. Of each class one signature
is cut into bands; classes that agree in a band are candidates. Within a group of candidates
signatures are compared a few hashes at a time, and a pair is dropped as soon as the
probability that its similarity reaches the threshold, given the matches so far, falls below
a chosen bound. What survives is decided on the full sets.

Links are wanted only as far as they join components, so the copies of one text that make up
a large group need one comparison each, not one for every pair. A group too large for one
task is split: first each block meets the member that holds the group together, and then
only members of different components meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.components import connected_components
from rulefold.llm.frames import in_small_batches
from rulefold.llm.words import Words, mix, spans_hash, text_slices
from rulefold.session import broadcast_if_bounded, reliable_checkpoint

SHINGLE_WORDS = 5
PERCENT = 80
#: A pair at the threshold shares no band with probability (1 - 0.8^5)^30, under one in 100,000.
BANDS, BAND_HASHES = 30, 5
HASHES = BANDS * BAND_HASHES
#: Hashes compared before each test, and the probability of a link below which a pair is dropped.
BATCH_HASHES = 25
MISS_PROBABILITY = 1e-6
#: Bytes of signatures and sets that one task compares; larger groups are split into blocks.
GROUP_BYTES = 16 * 1024 * 1024

_KEYS = np.random.default_rng(7).integers(0, 2**63, (2, HASHES), dtype=np.uint64) | np.uint64(1)
SUMMARY = "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary"


def fewest_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest matches among n hashes that leave a pair at least ``miss`` likely to reach the similarity.

    With a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    tail = 0.0
    for matches in range(n + 1):
        tail += comb(n + 1, matches) * similarity**matches * (1 - similarity) ** (n + 1 - matches)
        if tail >= miss:
            return matches
    return n


def _summaries(shingle: int, with_sets: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text"], 512 * 1024):
                words = Words(batch["text"].slice(at, to - at), fold_case=True)
                first, end, row = words.windows(shingle, short_whole=True)
                h = spans_hash(words.hashes(), first, end)
                own = np.sort(np.unique(h + row.astype(np.uint64) * _KEYS[0, 0], return_index=True)[1])
                h, row = h[own], row[own]
                bounds = np.searchsorted(row, np.arange(to - at + 1))
                full = np.flatnonzero(np.diff(bounds))
                signature = np.full((HASHES, to - at), 0xFFFFFFFF, np.uint32)
                keyed = np.empty_like(h)
                for i in range(HASHES if len(h) else 0):
                    np.multiply(np.bitwise_xor(h, _KEYS[1, i], out=keyed), _KEYS[0, i], out=keyed)
                    signature[i, full] = np.minimum.reduceat(keyed, bounds[:-1][full]) >> np.uint64(32)
                signature = np.ascontiguousarray(signature.T)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h ^ k)))) for k in _KEYS[1, :2]]
                columns = [
                    batch["doc_id"].slice(at, to - at), pa.array(np.diff(bounds)), *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                ]
                if with_sets:
                    columns.append(pa.array([np.sort(x).tobytes() for x in np.split(h, bounds[1:-1])], pa.binary()))
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "sum1", "sum2", "signature", "shingles"][: len(columns)])

    return summarise


def _linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    steps = range(BATCH_HASHES, HASHES + 1, BATCH_HASHES)
    fewest = [fewest_matches(n, percent / 100, MISS_PROBABILITY) for n in steps]

    def link(group: pa.Table) -> pa.Table:
        """Compare members of different components, and link each member to the least one that it reaches."""
        ids, tested, block = (group[c].to_numpy() for c in ("doc_id", "tested", "block"))
        cross = len(np.unique(block)) > 1
        signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in sets])
        root = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        for i in range(len(ids) - 1):
            rest = i + 1 + np.flatnonzero((root[i + 1 :] != root[i]) & ((tested[i + 1 :] != tested[i]) | (tested[i] < 0)))
            if cross:
                rest = rest[block[rest] != block[i]]
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            rest = rest[100 * small >= percent * large]
            matches = np.zeros(len(rest), np.int64)
            for n, least in zip(steps, fewest):
                part = slice(n - BATCH_HASHES, n)
                matches += (signature[rest, part] == signature[i, part]).sum(1)
                rest, matches = rest[matches >= least], matches[matches >= least]
            rest = rest[np.argsort(-matches, kind="stable")]
            while len(rest):
                some, rest = rest[:16], rest[16:]
                for j in some:
                    if root[j] == root[i]:
                        continue
                    both = np.searchsorted(sets[i], sets[j])
                    both = np.count_nonzero(sets[i][np.minimum(both, sizes[i] - 1)] == sets[j])
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        root[root == root[j]] = root[i]
                rest = rest[root[rest] != root[i]]
        least = np.full(len(ids), ids.max())
        np.minimum.at(least, root, ids)
        below = least[root] != ids
        return pa.table({"a": pa.array(ids[below]), "b": pa.array(least[root][below])})

    return link


MEMBER_BYTES = "octet_length(signature) + octet_length(shingles)"


def _with_sets(groups: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The members of groups (``group``, ``doc_id``, ``component``, ``tested``) with signatures and full sets."""
    needed = reliable_checkpoint(groups.select("doc_id").distinct())
    sets = texts.join(broadcast_if_bounded(needed), "doc_id", "left_semi").mapInArrow(_summaries(shingle, True), SUMMARY + ", shingles binary")
    return reliable_checkpoint(groups.join(sets, "doc_id").select("group", "doc_id", "component", "tested", "signature", "shingles"))


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members; each meets those of its ``block`` in the tasks that ``others`` names."""
    tasks = members.withColumn("other", F.explode("others")).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    tasks = tasks.select("group", "low", "high", "doc_id", "component", "tested", "signature", "shingles", "block")
    return tasks.groupBy("group", "low", "high").applyInArrow(_linker(percent), "a long, b long")


def _hub_blocks(members: DataFrame) -> DataFrame:
    """Split large groups into blocks that each hold the group's hub, so work grows with the members."""
    blocks = members.groupBy("group").agg(F.ceil(F.sum(F.expr(MEMBER_BYTES)) / GROUP_BYTES).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # The hub counts as a member of each block, not as a block of its own.
    at = F.explode(F.when(F.col("doc_id") == F.col("group"), every).otherwise(F.array(own)))
    return members.join(blocks, "group").withColumn("block", at).withColumn("others", F.array("block"))


def _component_blocks(members: DataFrame) -> DataFrame:
    """Split large groups into blocks and pair them up, but for blocks of the group's largest component.

    Its members are linked already. So if a few others join a huge component in a group, each
    of its members is sent once for each block of those few.
    """
    parts = members.groupBy("group", "component").agg(F.sum(F.expr(MEMBER_BYTES)).alias("bytes"))
    groups = parts.groupBy("group").agg(F.sum("bytes").alias("total"), F.max(F.struct("bytes", "component")).alias("most"))
    small = F.col("total") <= GROUP_BYTES
    groups = groups.select(
        "group", F.col("most.component").alias("largest"), small.alias("small"),
        F.ceil(F.col("most.bytes") / GROUP_BYTES).cast("int").alias("ours"), F.ceil((F.col("total") - F.col("most.bytes")) / GROUP_BYTES).cast("int").alias("rest"),
    )
    linked, key, last = F.col("component") == F.col("largest"), F.xxhash64("doc_id"), F.col("ours") + F.col("rest") - 1
    block = F.when(F.col("small"), 0).when(linked, F.pmod(key, "ours")).otherwise(F.col("ours") + F.pmod(key, "rest")).cast("int")
    others = F.when(F.col("small"), F.array(F.lit(0))).when(linked, F.sequence("ours", last)).otherwise(F.sequence(F.lit(0), last))
    return members.join(groups, "group").withColumn("block", block).withColumn("others", others)


def near_duplicate_components(documents: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more, and name their components.

    A shingle is ``shingle`` consecutive words (runs of characters other than ASCII white
    space), A-Z read as a-z; a text of fewer words is one shingle. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id``, the least id reachable over
    links, and ``kept``, true for the document of that id.

    NULL, empty and blank texts have no shingles and are linked with nothing. A row with a
    NULL id stands alone, with a NULL component, and is kept. Rows that share an id are one
    document and in one component. An empty table gives an empty result. Only ``doc_id``
    and ``text`` are read.
    """
    texts = in_small_batches(documents).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = reliable_checkpoint(texts.mapInArrow(_summaries(shingle, False), SUMMARY))
    same = ["n_shingles", "sum1", "sum2"]
    linked = summary.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    narrow = linked.select("doc_id", *same).join(classes, same)
    classed = reliable_checkpoint(narrow.select("doc_id", "class_id"))

    one = linked.join(classes, same, "left").where("doc_id = class_id").select("doc_id", "signature")
    width = 4 * BAND_HASHES
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))
    bands = one.select("doc_id", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    shared = reliable_checkpoint(bands.join(shared.drop("last"), "band"))

    # First each candidate meets the least member of the bands it shares most often.
    hubs = shared.groupBy("doc_id", "hub").count().groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("group"))
    hubs = reliable_checkpoint(hubs.union(hubs.select("group", "group")).distinct())
    groups = hubs.select("group", "doc_id", F.col("doc_id").alias("component"), F.lit(-1).cast("long").alias("tested"))
    blocks = _hub_blocks(_with_sets(groups, texts, shingle))
    first = reliable_checkpoint(_compare(blocks, percent))
    found = first.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component"))

    # Then the bands whose members are still apart, but for pairs that have met.
    met = blocks.where("doc_id != group").select("doc_id", F.when(F.col("blocks") == 1, F.col("group")).otherwise(F.xxhash64("group", "block")).alias("tested"))
    apart = (
        shared.select("doc_id", "band").join(found, "doc_id", "left").join(met, "doc_id", "left")
        .select(F.col("band").alias("group"), "doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("tested", "doc_id").alias("tested"))
    )
    open_bands = apart.groupBy("group").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.min("tested").alias("t1"), F.max("tested").alias("t2"))
    open_bands = open_bands.where("c1 != c2 and t1 != t2").select("group")
    second = _compare(_component_blocks(_with_sets(apart.join(open_bands, "group"), texts, shingle)), percent)

    everything = classed.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).union(first).union(second)
    component = connected_components(everything).withColumnRenamed("node", "doc_id")
    named = summary.select("doc_id", "n_shingles").join(component, "doc_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)
