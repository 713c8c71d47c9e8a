"""How document filters interact: what each removes, alone and after the others, in every order.

Filters that are applied one after the other hide each other's effect. This audit counts,
for every order of the filters, what each step removes, what an earlier step had already
taken, and which good or toxic documents go.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.llm.term_matrix import term_matrix, word_totals

#: A: too few words, B: too few different words, C: too many capitals, D: signs of markup, E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SIGNS = "[#$%&*|]"


def _bits(*failed: Column) -> Column:
    """The filters that a document fails as a number, the first filter in the lowest bit."""
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by ``part`` (their language), ``failed`` (filters as bits), ``good`` and ``toxic``.

    A NULL text is an empty one, a NULL language an empty string. A document is a copy if
    its text is that of a smaller ``doc_id``; repeated rows of one id are no copies of each
    other, and neither are rows without an id. Labels without a document count for nothing;
    of several labels of one id, one that says good or toxic is enough.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text)).alias("capitals"), text.rlike(SIGNS).alias("signs"),
    )
    matrix, _ = term_matrix(known, ["doc_id", "part", "content", "capitals", "signs"])
    words = word_totals(matrix).select("document.*", "n_words", "n_distinct")
    own = _bits(F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"), F.col("capitals"), F.col("signs"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    marks = [F.coalesce(n, F.lit(False)).alias(n) for n in ("good", "toxic")]
    rows = words.select("doc_id", "part", "content", own.alias("failed")).join(judged, "doc_id", "left").select("doc_id", "part", "content", "failed", *marks)

    # Copies are counted, not joined: of each text, only the rows with its least id are no copies.
    group = ["content", "part", "failed", "good", "toxic"]
    repeats = rows.groupBy("doc_id", *group).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    texts = repeats.groupBy(*group).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))).alias("with_id"), first.alias("first"))
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("content"))
    copies = F.coalesce(F.col("with_id") - F.when(is_first, F.col("first.n")).otherwise(0), F.lit(0))
    split = texts.withColumn("copies", copies).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), (F.col("n") - F.col("copies")).alias("n")),
        F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), F.col("copies").alias("n")),
    )))
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def _steps(spark: SparkSession, filters: str) -> DataFrame:
    """What happens to documents that fail certain filters at every step of every order."""
    rows = []
    for order in permutations(range(len(filters))):
        name = "".join(filters[i] for i in order)
        for step, this in enumerate(order, 1):
            before = sum(1 << i for i in order[: step - 1])
            for failed in range(1 << len(filters)):
                fails, gone = bool(failed >> this & 1), bool(failed & before)
                # Of all orders, each filter that a document fails comes first in an equal share.
                share = factorial(len(filters)) // failed.bit_count() if fails else 0
                rows.append((failed, name, step, not gone and not fails, fails and not gone, fails and gone, failed == 1 << this, share))
    return spark.createDataFrame(rows, "failed int, filter_order string, step int, stays boolean, goes boolean, went boolean, alone boolean, share long")


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part, order of ``filters`` and step, what the step's filter does to the part's documents.

    ``counts`` says how many documents ``n`` of each ``part`` fail which filters (``failed``,
    the first filter in the lowest bit), and whether they are ``good`` or ``toxic``. All
    parts have all orders and steps, zeros included; without documents there are no rows.
    """
    rows = counts.join(F.broadcast(_steps(counts.sparkSession, filters)), "failed")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return rows.groupBy("part", "filter_order", "step").agg(
        total(F.col("stays")).alias("kept"), total(F.col("goes")).alias("removed"), total(F.col("went")).alias("redundant"), total(F.col("alone")).alias("unique_fails"),
        total(F.col("goes") & F.col("good")).alias("good_lost"), total(F.col("goes") & F.col("toxic")).alias("toxic_lost"), F.sum(F.col("n") * F.col("share")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all five filters over all documents, by language."""
    tables = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failed_filters(*tables))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
judged AS (SELECT doc_id, bool_or(coalesce(quality = 1, false)) AS good, bool_or(coalesce(toxic = 1, false)) AS toxic FROM labels GROUP BY doc_id),
flags AS (
  SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
      || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
      || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
      || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
      || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM texts LEFT JOIN judged USING (doc_id)),
counts AS (SELECT part, good, toxic, failed, count(*) AS n FROM flags GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (
  SELECT filter_order, step, filter_order[step] AS this, CASE WHEN step > 1 THEN filter_order[1:step - 1] ELSE '' END AS earlier
  FROM orders, (SELECT unnest(range(1, 6)) AS step)),
effects AS (
  SELECT *, contains(failed, this) AS fails, earlier != '' AND regexp_matches(failed, '[' || earlier || '-]') AS gone FROM counts, steps),
audit AS (
  SELECT part, filter_order, step, this, sum(n) FILTER (NOT fails AND NOT gone) AS kept, sum(n) FILTER (fails AND NOT gone) AS removed,
         sum(n) FILTER (fails AND gone) AS redundant, sum(n) FILTER (failed = this) AS unique_fails,
         sum(n) FILTER (fails AND NOT gone AND good) AS good_lost, sum(n) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
  FROM effects GROUP BY ALL)
SELECT part, filter_order, step::INTEGER AS step,
       coalesce(kept, 0)::BIGINT AS kept,
       coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant,
       coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost,
       coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       sum(coalesce(removed, 0)) OVER (PARTITION BY part, this)::BIGINT AS shapley
FROM audit
"""
