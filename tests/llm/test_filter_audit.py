"""The term matrix against counted words, and the filter audit against its SQL."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rulefold.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, document_filter_audit
from rulefold.llm.term_matrix import term_matrix


def test_matrix_holds_each_documents_word_counts(spark, documents):
    matrix, dictionary = term_matrix(documents, documents.columns, shard_bytes=2_000)
    names = dict((r.word_id, r.word) for r in dictionary.collect())
    assert len(names) == dictionary.select("word").distinct().count()
    got, shards = [], matrix.collect()
    for s in shards:
        for document, a, b in zip(s.documents, s.starts, s.starts[1:]):
            assert s.words[a:b] == sorted(set(s.words[a:b]))
            got.append((document.doc_id, document.text, {names[w]: n for w, n in zip(s.words[a:b], s.counts[a:b])}))
    want = [(r.doc_id, r.text, Counter(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in documents.collect()]
    assert sorted(map(repr, ((i, t, sorted(c.items())) for i, t, c in got))) == sorted(map(repr, ((i, t, sorted(c.items())) for i, t, c in want)))
    assert len(shards) > 5


def test_a_file_of_many_shards_is_written_and_read_in_small_parts(spark):
    rows = spark.range(0, 24, 1, 1).select("id", F.expr("array_join(transform(sequence(1, 16000), i -> sha2(concat(id, ' ', i), 256)), ' ')").alias("text"))
    matrix, _ = term_matrix(rows, ["id"])
    files = [pq.read_metadata(f.removeprefix("file:")) for f in matrix.inputFiles()]
    sizes = [f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)]
    assert len(files) == 1 and len(sizes) > 1
    assert max(sizes) < 32 * 1024 * 1024


def test_audit_equals_its_sql(spark, documents, tmp):
    # The SQL has no rule for rows without an id, so they are tested apart.
    documents.write.parquet(f"{tmp}/documents.parquet")
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 300, 3)] + [(3, None, 1), (9999, 1, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tmp}/{name}.parquet/*.parquet'")
    want = con.sql(DOCUMENT_FILTER_AUDIT_SQL)
    got = document_filter_audit(spark, tmp)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_rows_without_an_id_are_no_copies(spark, tmp):
    rows = [(None, "same text", "en"), (None, "same text", "en"), (5, "same text", "en"), (6, "same text", "en"), (6, "same text", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    got = {r.step: r for r in document_filter_audit(spark, tmp).where("filter_order = 'EABCD'").collect()}
    assert (got[1].removed, got[1].kept, got[2].removed, got[2].kept) == (2, 3, 3, 0)


def test_an_empty_table_has_no_audit(spark, tmp):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    assert document_filter_audit(spark, tmp).count() == 0
