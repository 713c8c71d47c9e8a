"""Language identification by a linear-chain conditional random field over words.

Each word has features: its affixes, the character n-grams inside it and the word itself as
a lexicon entry. Learned transitions between neighbouring words make one foreign word in a
sentence unlikely and a longer foreign passage likely, so texts that switch languages are
labelled word by word. A document's language is the one with the largest expected share of
its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import with_text
from rulefold.llm.words import Words, text_slices

#: Training reads at most about this many passages of each language, one from a document.
PASSAGES, PASSAGE_CHARS = 600, 600
#: Words that are worked through one after the other; the parts of a longer text are joined by their products.
CHAIN_WORDS = 64
#: Words after which training passages switch language, on average.
SWITCH_WORDS = 16
FEATURES = 2**17
NGRAMS = (2, 3, 4)
STEPS, RATE, DECAY = 40, 0.5, 1e-4
UNKNOWN = "und"

_BYTES = np.arange(256)
#: Everything but ASCII letters and non-ASCII characters.
NOT_LETTER = (_BYTES < 0x80) & ~np.isin(_BYTES | 0x20, np.arange(0x61, 0x7B))


class Model(NamedTuple):
    """Weights of each feature for each language, and of each step from one language to the next."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray


class _Features:
    """Features of the different words of a text slice; ``which`` gives each word's row."""

    def __init__(self, words: Words):
        _, first, self.which = np.unique(h := words.hashes(), return_index=True, return_inverse=True)
        start, size = words.start[first] - 1, words.end[first] - words.start[first] + 2
        self.starts = np.cumsum(size) - size
        self.word = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(self.word)) - self.starts[self.word]
        left = size[self.word] - place
        byte = words.data[np.clip(start[self.word] + place, 0, max(len(words.data) - 1, 0))].astype(np.uint32)
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        byte[(place == 0) | (left == 1)] = 0x20
        byte = np.append(byte, np.zeros(max(NGRAMS), np.uint32))
        self.ids = []
        for n in NGRAMS:
            code = np.full(len(self.word), n, np.uint32)
            for i in range(n):
                code = code * np.uint32(0x01000193) ^ byte[i : i + len(code)]
            # Feature 0 stands for n-grams that would leave the word; its weights stay 0.
            code = code * np.uint32(0x9E3779B1) >> np.uint32(15)
            self.ids.append(np.where(left >= n, np.maximum(code, 1), 0))
        self.lexicon = np.maximum(h[first] >> np.uint64(47), 1).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros((0, weights.shape[1]), np.float32)
        return weights[self.lexicon] + sum(np.add.reduceat(weights[ids], self.starts) for ids in self.ids)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sums of the words' errors for each feature."""
        out = np.zeros((FEATURES, errors.shape[1]), np.float32)
        for k in range(errors.shape[1]):
            mine = np.bincount(self.which, errors[:, k], len(self.lexicon))
            out[:, k] = np.bincount(self.lexicon, mine, FEATURES)
            for ids in self.ids:
                out[:, k] += np.bincount(ids, mine[self.word], FEATURES)
        out[0] = 0
        return out


def _marginals(scores: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each word's language odds, and expected counts of the steps.

    Texts are cut into chains of ``CHAIN_WORDS``. The product of a chain's factors carries
    what is known from the words before it to its end, and from those after it to its
    start, so the odds are those of the whole text. Steps are counted within chains.
    """
    counts = np.diff(rows)
    parts = -(-counts // CHAIN_WORDS)
    # The first chains of all texts come first, then the second ones, texts with more chains ahead.
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-parts, kind="stable")] = np.arange(len(counts))
    held = np.array([np.count_nonzero(parts > c) for c in range(parts.max(initial=0))], np.int64)
    begin = np.concatenate(([0], np.cumsum(held)))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(scores)) - rows[row]
    chain, at = begin[place // CHAIN_WORDS] + rank[row], place % CHAIN_WORDS
    n, k = int(begin[-1]), scores.shape[1]
    fit = np.ones((CHAIN_WORDS, n, k), np.float32)
    fit[at, chain] = np.exp(scores - scores.max(1, keepdims=True))
    there = np.zeros((CHAIN_WORDS + 1, n, 1), bool)
    there[at, chain] = True
    step = np.exp(steps - steps.max()).astype(np.float32)

    before, after = np.ones((n, k), np.float32), np.ones((n, k), np.float32)
    if len(held) > 1:
        # whole[i, a, b]: chain i ends in language b if the word before it is in a; a text's first word has none before.
        whole = np.tile(np.eye(k, dtype=np.float32), (n, 1, 1))
        for t in range(CHAIN_WORDS):
            onward = (whole.reshape(-1, k) @ step).reshape(n, k, k)
            if t == 0:
                onward[: held[0]] = whole[: held[0]]
            onward *= fit[t][:, None, :]
            whole = np.where(there[t][:, None], onward / onward.sum((1, 2), keepdims=True), whole)
        for c in range(1, len(held)):
            here, last = slice(begin[c], begin[c + 1]), slice(begin[c - 1], begin[c - 1] + held[c])
            came = np.einsum("ia,iab->ib", before[last], whole[last])
            before[here] = came / came.sum(1, keepdims=True)
        for c in range(len(held) - 1, 0, -1):
            here, last = slice(begin[c], begin[c + 1]), slice(begin[c - 1], begin[c - 1] + held[c])
            comes = np.einsum("iab,ib->ia", whole[here], after[here])
            after[last] = comes / comes.sum(1, keepdims=True)

    ahead, back = np.empty_like(fit), np.ones_like(fit)
    for t in range(CHAIN_WORDS):
        ahead[t] = ((ahead[t - 1] if t else before) @ step) * fit[t]
        if t == 0:
            ahead[0, : held[0] if len(held) else 0] = fit[0, : held[0] if len(held) else 0]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    back[-1] = after
    for t in range(CHAIN_WORDS - 2, -1, -1):
        comes = (fit[t + 1] * back[t + 1]) @ step.T
        back[t] = np.where(there[t + 1], comes / comes.sum(1, keepdims=True), 1)
    odds = ahead * back
    odds /= odds.sum(2, keepdims=True)
    taken = np.zeros((k, k))
    for t in range(CHAIN_WORDS - 1):
        pair = ahead[t][:, :, None] * step * (fit[t + 1] * back[t + 1])[:, None, :]
        taken += (pair / pair.sum((1, 2), keepdims=True))[there[t + 1][:, 0]].sum(0)
    return odds[at, chain], taken


def fit(passages: list[tuple[str, str]], seed: int = 5) -> Model:
    """Train on (language, passage) pairs by gradient ascent on the likelihood of the words' labels.

    The passages are cut and shuffled into chains that switch language now and then, so that
    the transitions are learned along with the words.
    """
    languages = sorted({language for language, _ in passages})
    rng = np.random.default_rng(seed)
    pieces = []
    for language, text in passages:
        words = text.split()
        while words:
            n = int(rng.geometric(1 / SWITCH_WORDS))
            pieces.append((languages.index(language), " ".join(words[:n])))
            words = words[n:]
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = Words(pa.array([text for _, text in pieces], pa.string()), NOT_LETTER, fold_case=True)
    label = np.repeat([language for language, _ in pieces], np.diff(words.rows)).astype(np.int64)
    features, k = _Features(words), len(languages)
    weights, steps = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    if not len(words):
        return Model(languages, weights, steps)
    truth = np.eye(k, dtype=np.float32)[label]
    inside = np.arange(1, len(label)) % CHAIN_WORDS != 0
    real = np.zeros((k, k))
    np.add.at(real, (label[:-1][inside], label[1:][inside]), 1)
    chains = np.append(np.arange(0, len(label), CHAIN_WORDS), len(label))
    seen, seen_steps = np.full_like(weights, 1e-8), np.full((k, k), 1e-8)
    for _ in range(STEPS):
        odds, taken = _marginals(features.scores(weights)[features.which], chains, steps)
        slope = features.gradient(truth - odds) / len(label) - DECAY * weights
        slope_steps = (real - taken) / len(label) - DECAY * steps
        seen += slope**2
        seen_steps += slope_steps**2
        weights += RATE * slope / np.sqrt(seen)
        steps += RATE * slope_steps / np.sqrt(seen_steps)
    return Model(languages, weights.astype(np.float32), steps)


def word_odds(texts: pa.Array, model: Model) -> tuple[Words, np.ndarray]:
    """The words of the texts and each one's probability of being in each language."""
    words = Words(texts, NOT_LETTER, fold_case=True)
    features = _Features(words)
    return words, _marginals(features.scores(model.weights)[features.which], words.rows, model.steps)[0] if len(words) and model.languages else np.zeros((len(words), len(model.languages)))


def _whole_words(passage: str, first_cut: bool, last_cut: bool) -> str:
    """The passage without the words that its ends cut in two; all of it if it has no others."""
    words = passage.split()
    return " ".join(words[first_cut : len(words) - last_cut] or words)


def learn_languages(labelled: DataFrame) -> Model:
    """Train on ``doc_id``, ``text`` and ``lang``; rows without text or language teach nothing.

    Of each language about ``PASSAGES`` documents are drawn by a hash of their id, and of each
    one passage of ``PASSAGE_CHARS`` characters from anywhere in it, less the words cut by its ends.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, PASSAGES / n)])[F.col("lang")]
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARS))
    start = start.cast("int")
    cut = lambda at: (at > 1) & F.substring("text", at - 1, F.lit(2)).rlike(r"(?U)^\S\S$")
    passage = F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text")
    drawn = labelled.where(draw < share).select("doc_id", "lang", passage, cut(start).alias("first_cut"), cut(start + PASSAGE_CHARS).alias("last_cut"))
    return fit([(r["lang"], _whole_words(r["text"], r["first_cut"], r["last_cut"])) for r in sorted(drawn.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))])


def _identifier(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text"]):
                part = batch.slice(at, to - at)
                words, odds = word_odds(part["text"], model)
                total = np.concatenate((np.zeros((1, odds.shape[1])), np.cumsum(odds, 0, dtype=np.float64)))
                total = total[words.rows[1:]] - total[words.rows[:-1]]
                known = part["lettered"].to_numpy(zero_copy_only=False) & (np.diff(words.rows) > 0) & bool(model.languages)
                best = np.where(known, total.argmax(1), -1) if model.languages else np.full(len(part), -1)
                score = np.where(known, total.max(1, initial=0) / np.maximum(np.diff(words.rows), 1), 0).clip(0, 1)
                shares = [[{"lang": names[k], "words": float(row[k])} for k in np.flatnonzero(row >= 0.5)] if ok else [] for row, ok in zip(total, known)]
                yield pa.record_batch([part["document"], pa.array(names[best], pa.string()), pa.array(score), pa.array(shares, SHARES)], ["document", "lang_pred", "score", "languages"])

    return identify


SHARES = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.float64())]))


def identify_languages(documents: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Label every word of each whole text and name the text's main language.

    Returns ``document``, a struct of the columns named in ``keep``, with ``lang_pred``, its
    ``score`` (the expected share of words in that language) and ``languages``, the expected
    number of words in each language present. A NULL text, or one without a letter, is
    ``und`` with score 0, as is everything if the model has seen no language. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    rows = with_text(documents, keep).withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = rows.select("document", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<lang:string,words:double>>)").alias("languages")).schema
    return rows.mapInArrow(_identifier(model), schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    found = identify_languages(documents, model, ["doc_id"]).select("document.doc_id", "lang_pred", "score", "languages")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
