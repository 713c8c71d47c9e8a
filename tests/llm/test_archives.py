"""Shards, web archives and the pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import comb

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from rulefold.llm import sharding, warc


def test_shards_have_exact_sizes_and_gapless_slots(documents, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BYTES", 20_000)
    got = sharding.shuffle_into_shards(documents).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == documents.count() and set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got[0].document.asDict().keys() == set(documents.columns)
    assert sharding.shuffle_into_shards(documents.where("false")).count() == 0


def test_documents_are_dealt_whole(spark, data_dir, monkeypatch):
    dealt, deal = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda documents: dealt.append(deal(documents)) or dealt[-1])
    got = sharding.document_shards(spark, f"{data_dir}/sf0.001").collect()
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    assert Counter(r.document for r in dealt[0].collect()) == Counter(rows)
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)


def test_communication_matrix_is_exact_and_uniform():
    drawn = np.array([sharding.communication_matrix([40, 0, 25], 4, seed) for seed in range(2000)])
    assert (drawn.sum(2) == [40, 0, 25]).all() and (drawn.sum(1) == [17, 16, 16, 16]).all()
    # The variance of a hypergeometric count: n K/N (1 - K/N) (N - n)/(N - 1).
    n, k, total = 40, 16, 65
    assert abs(drawn[:, 0, 1].var() - n * k / total * (1 - k / total) * (total - n) / (total - 1)) < 0.4


def test_counts_follow_the_hypergeometric_distribution_at_any_size():
    rng = np.random.default_rng(5)
    for good, bad, n in ((3, 4, 5), (1, 60, 30), (7, 0, 4), (0, 5, 2), (5, 5, 10)):
        drawn = Counter(sharding.hypergeometric(rng, good, bad, n) for _ in range(20_000))
        for k in range(n + 1):
            chance = comb(good, k) * comb(bad, n - k) / comb(good + bad, n)
            assert abs(drawn[k] / 20_000 - chance) < 0.02 and (chance or not drawn[k])
    good, bad, n = 4 * 10**10, 6 * 10**10, 10**7
    drawn = np.array([sharding.hypergeometric(rng, good, bad, n) for _ in range(500)])
    spread = (n * 0.4 * 0.6) ** 0.5
    assert abs(drawn.mean() - 0.4 * n) < spread / 4 and 0.85 < drawn.std() / spread < 1.15
    matrix = sharding.communication_matrix([10**9, 0, 3 * 10**9 + 1], 3, 1)
    assert (matrix.sum(1) == [10**9, 0, 3 * 10**9 + 1]).all() and matrix.sum(0).max() - matrix.sum(0).min() == 1


def test_archives_return_every_page(spark, tmp, monkeypatch):
    monkeypatch.setattr(warc, "READ_RECORDS", 3)
    rows = [(i, f"http://a.example/{i}", "é" * (400 + i // 3 * 200), "f") for i in range(12)]
    rows += [(20, None, None, "f"), (21, "http://b.example/a b\r\nc", "", "f"), (None, "u", "é" * 1000, "f"), (11, "http://a.example/11", rows[11][2], "f")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string").repartition(3)
    warc.write_archives(pages, f"{tmp}/w")
    got = warc.read_records(warc.read_index(spark, f"{tmp}/w"), f"{tmp}/w").collect()
    last = {}
    for page_id, _, html, _ in rows:
        last[html] = max(last.get(html, -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        other = last[html] if len(data) >= 1000 and last[html] != page_id else None
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), other, None if other is not None else data))
    same = lambda r: str(r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got), key=same) == sorted(expected, key=same)
    some = warc.read_index(spark, f"{tmp}/w").where("page_id in (2, 9)")
    assert {r.page_id for r in warc.read_records(some, f"{tmp}/w").collect()} == {2, 9}


def test_pipeline_stages_keep_the_columns(spark, documents, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.columns == documents.columns and docs.count() > 0
        assert stage(spark, docs.where("false"), root).count() == 0
    out = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert out.where("size(ids) = 0").count() == 0


def test_documents_without_known_languages_stay(spark, documents, data_dir):
    unnamed = documents.withColumn("lang", F.when(F.col("text").isNull(), "en"))
    left = corpus_pipeline.name_languages(spark, unnamed, data_dir)
    lettered = [r for r in unnamed.collect() if re.search("[^\\W\\d_]", r.text or "")]
    assert len(lettered) > 300 and Counter(left.collect()) == Counter(lettered)


def test_stages_allow_columns_with_names_of_their_own(spark, documents, data_dir):
    docs = documents.select("*", *[F.lit("own").alias(c) for c in ("lang_pred", "left_text", "ids", "hits")])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
    assert docs.where("lang_pred != 'own' or left_text != 'own'").count() == 0
    assert docs.schema["ids"].dataType.simpleString() == "array<int>" and docs.count() > 0


def test_near_copies_leave_no_fragments(spark, data_dir):
    """Made-up texts of ten lines; each near copy changes one word."""
    line = lambda i, k: " ".join(f"word{i}x{k}x{n}" for n in range(12))
    texts = [[line(i, k) for k in range(10)] for i in range(30)]
    copies = [[*t[:4], t[4].replace("x7", "other thing"), *t[5:]] for t in texts]
    docs = spark.createDataFrame([(i, "\n".join(t), "en", "s", 0) for i, t in enumerate(texts + copies)], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, data_dir)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))


def test_pipeline_runs_over_a_whole_table(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    total = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert 0.7 * total < out.count() <= total
