"""From raw documents to training tokens: the stages that clean a corpus, each written before the next.

``run`` applies them to the table ``documents``. Every stage but the last returns the
columns of that table, so stages can be left out or run on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.decontamination import find_benchmark_passages
from rulefold.llm.languages import UNKNOWN, identify_languages, learn_languages
from rulefold.llm.line_dedup import remove_repeated_lines
from rulefold.llm.near_dedup import near_duplicate_components
from rulefold.llm.pieces import encode_pieces, model_path
from rulefold.session import broadcast_if_bounded, reliable_checkpoint, work_dir


#: A document that loses more than this share of its text to repeated lines is a near copy, not a text of its own.
REPEATED_SHARE = 0.8


def _changed(docs: DataFrame, **columns: Column) -> list[Column]:
    """The columns of ``docs`` out of the struct ``document``, some of them replaced."""
    return [columns.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in a missing ``lang`` from the text; documents without text or letters go.

    If no document with text names its language, none can be learned and ``lang`` stays as it is.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, docs.columns).where(F.col("lang_pred") != UNKNOWN)
    return found.select(_changed(docs, lang=F.coalesce("document.lang", "lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that earlier documents have; a document that mostly consists of them goes.

    Else the few changed lines of a near copy would stay as a document of their own. NULL
    and empty texts lose nothing and stay.
    """
    cut = remove_repeated_lines(docs, docs.columns)
    left = F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""))
    whole = F.length(F.regexp_replace("document.text", r"[\x20\x09-\x0D]+", ""))
    cut = cut.where((F.col("n_removed") == 0) | ((left > 0) & (left >= (1 - REPEATED_SHARE) * whole)))
    return cut.select(_changed(docs, text=F.col("text"), n_chars=F.length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows that share an id are one document."""
    kept = near_duplicate_components(docs).where("kept and doc_id is not null").groupBy("doc_id").count()
    kept = reliable_checkpoint(kept)
    once, repeated = (broadcast_if_bounded(kept.where(rows).select("doc_id")) for rows in ("count = 1", "count > 1"))
    single = docs.join(once, "doc_id", "left_semi").union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return single.union(docs.where("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``.

    NULL and empty texts hold none and stay, repeated rows go or stay together, and an empty
    table on either side drops nothing.
    """
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), docs.columns)
    return found.where(F.size("hits") == 0).select(_changed(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text as ``ids``, in place of a column of that name.

    NULL and empty texts have no ids; repeated rows are encoded alike, and an empty table
    stays empty.
    """
    kept = [c for c in docs.columns if c.lower() != "ids"]
    return encode_pieces(docs, model_path(), kept).select(*[F.col(f"document.`{c}`") for c in kept], "ids")


STAGES = [
    ("language_id", name_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
