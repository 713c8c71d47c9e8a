"""Benchmark passages, quality rules, languages, tokens and pieces."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rulefold.llm import decontamination, languages, pieces, quality, token_files, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages_match_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 400)  # several passes
    texts = {(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()}
    long = [t for i, t in sorted(texts, key=str) if t and len(t.split()) > 40][:6]
    items = [(i, " ".join(t.upper().split()[5 : 9 + 4 * i])) for i, t in enumerate(long)] + [(50, None), (51, "!"), (None, long[0]), (52, long[1].split()[3])]
    windows = {}
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for item, text in items:
        words = lower(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add("" if item is None else str(item))
    expected = {}
    for doc_id, text in texts:
        words, hit, found = lower(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        expected[doc_id] = (len(words), len(hit), sorted(found))
    got = decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"), documents.columns).collect()
    assert len(got) == documents.count()
    assert {r.document.doc_id: (r.n_words, sum(s.end - s.start for s in r.hits), r["items"]) for r in got} == expected


def test_an_empty_benchmark_hits_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_passages(documents, none, ["doc_id"]).where("size(hits) > 0").count() == 0


def test_quality_measures_match_brute_force(documents):
    expected = Counter()
    for r in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text := r.text or "")
        at = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if at[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)] += 1
    got = quality.judge_documents(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    assert not any(r.kept for r in got if r.base_failed or not r.n_words)


def test_documents_made_of_boilerplate_are_rejected(spark):
    menu = " ".join(f"entry{i}" for i in range(30))
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    rows = [(i, f"{menu}\n{own(i)[:40]}" if i < 40 else own(i), "a") for i in range(100)]
    rows += [(100 + i, own(200), "a") for i in range(40)]  # exact copies do not condemn each other
    kept = {r.doc_id for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(40, 140))


def test_boilerplate_lines_are_removed(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    rows = [(i, f"Home  NEWS\n{own(i)}\n\n home news\nlast {i}\nAll rights reserved", None) for i in range(30)]
    rows += [(30, "Home news\n" + own(30), "b"), (31, None, None), (32, "home news", None)]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all((got[i].text, got[i].n_boilerplate, got[i].kept) == (f"{own(i)}\n\nlast {i}", 7, True) for i in range(30))
    assert [(got[i].text, got[i].n_boilerplate) for i in (30, 31, 32)] == [(rows[30][1], 0), (None, 0), ("", 2)]


def test_boilerplate_of_a_large_host_is_found(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    notice = " ".join(f"term{k}" for k in range(30))
    rows = [(i, f"{notice}\npage {i}" if i < 21 else own(i), "a") for i in range(2_200)]
    got = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == set(range(21))


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = languages.document_languages(spark, f"{data_dir}/sf0.01").join(frame.select("doc_id", "lang"), "doc_id")
    share = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98
    model = languages.learn_languages(frame)
    de, fr = (" ".join(frame.where(F.col("lang") == x).first().text.split()[:40]) for x in ("de", "fr"))
    odds = languages.word_odds(pa.array([f"{de} {fr}"]), model)[1].argmax(1)
    named = [model.languages[i] for i in odds]
    assert named[:40].count("de") >= 36 and named[-40:].count("fr") >= 36


def test_word_odds_equal_plain_sums():
    rng = np.random.default_rng(4)
    steps = rng.normal(0, 2, (3, 3))
    rows = np.cumsum([0, 5, 0, 200, 64, 1, 65, 130])
    scores = rng.normal(0, 1, (rows[-1], 3))
    odds = languages._marginals(scores, rows, steps)[0]
    # All label sequences of the short text, one by one.
    sums = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        weight = np.exp(sum(scores[i, x] for i, x in enumerate(labels)) + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
        sums[range(5), labels] += weight
    assert np.allclose(odds[:5], sums / sums.sum(1, keepdims=True), atol=1e-5)
    for a, b in zip(rows, rows[1:]):
        ahead, back = np.exp(scores[a:b]), np.ones((b - a, 3))
        for i in range(1, b - a):
            ahead[i] *= ahead[i - 1] @ np.exp(steps) / ahead[i - 1].sum()
        for i in range(b - a - 2, -1, -1):
            back[i] = np.exp(steps) @ (np.exp(scores[a + i + 1]) * back[i + 1])
            back[i] /= back[i].sum()
        want = ahead * back
        assert np.allclose(odds[a:b], want / want.sum(1, keepdims=True), atol=1e-4)


def test_short_texts_and_texts_without_spaces_teach(spark):
    han = "".join(chr(0x4E00 + i * 7 % 900) for i in range(2_000))
    rows = [(i, "guten Morgen", "de") for i in range(20)] + [(20 + i, "hello", "en") for i in range(20)] + [(40 + i, han, "zh") for i in range(20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.identify_languages(labelled, languages.learn_languages(labelled), ["lang"])
    assert found.where("lang_pred != document.lang").count() == 0


def test_words_cut_by_a_passage_do_not_teach(spark, monkeypatch):
    monkeypatch.setattr(languages, "PASSAGE_CHARS", 10)
    monkeypatch.setattr(languages, "fit", lambda passages: passages)
    text = "one two three four five six seven"
    taught = languages.learn_languages(spark.createDataFrame([(i, text, "en") for i in range(200)], "doc_id long, text string, lang string"))
    assert len(taught) == 200 and all(set(passage.split()) <= set(text.split()) for _, passage in taught if " " in passage)


def test_texts_without_letters_have_no_language(spark, documents):
    model = languages.learn_languages(documents)
    got = {r.document.doc_id: r for r in languages.identify_languages(documents, model, documents.columns).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {300, 301, 302, 303}
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = languages.identify_languages(documents, languages.learn_languages(documents.where("false")), ["doc_id"])
    assert untaught.where("lang_pred != 'und' or score != 0").count() == 0


def test_token_files_return_every_text(spark, documents, tmp, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 50_000)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    marked = ["a<|endoftext|> b", "<|endoftext|><|endoftext|>", "!<|endof", "text|> x", "<|endoftext"]
    documents = documents.union(spark.createDataFrame([(2000 + i, t, None, None, None, 0, None) for i, t in enumerate(marked)], documents.schema)).coalesce(2)
    token_files.write_token_files(documents, f"{tmp}/t", path)
    got = sorted(token_files.read_token_files(spark, f"{tmp}/t").collect(), key=lambda r: r.start)
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()))
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    start = 0
    for r, (_, text) in zip(got, rows):
        assert r["ids"] == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r["ids"]))
        start += r.n_tokens
    one = token_files.read_token_files(spark, f"{tmp}/t", [7]).collect()
    assert [(r.doc_id, r.start) for r in one] == [(r.doc_id, r.start) for r in got if r.doc_id == 7]


def test_texts_without_spaces_do_not_fill_the_encoder(monkeypatch):
    monkeypatch.setattr(words, "MOST_IDS", 50_000)
    encoder = words.SpanEncoder(lambda spans: [[ord(c) for c in s] for s in spans])
    for i in range(200):
        texts = [f"{i}-{k}-" + "字" * 200 for k in range(100)]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        ends = np.cumsum([len(t.encode()) for t in texts])
        ids, bounds = encoder(data, np.append(0, ends[:-1]), ends)
        assert [chr(c) for c in ids[bounds[7] : bounds[8]]] == list(texts[7])
        assert encoder.ids.nbytes < 500_000


def test_pieces_equal_the_library(spark, documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    spaces = [(1000 + n, " " * n + "x" * (n % 2), None, None, None, 0, None) for n in range(60)]
    frame = documents.union(spark.createDataFrame(spaces, documents.schema))
    encoded = pieces.encode_pieces(frame, path, ["doc_id", "text"])
    for r in pieces.decode_pieces(encoded, path, "back").collect():
        text = r.document.text or ""
        assert r["ids"] == library.encode(text)
        assert r.back == text.replace("▁", " ") and r.round_trip == ("▁" not in text)


def test_models_of_another_kind_are_refused(tokenizer_dir, tmp):
    """Later fields of a message replace earlier ones, so settings appended to the file change it."""
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    for setting, fault in ((b"\x12\x02\x18\x01", "not a byte-pair model"), (b"\x1a\x02\x20\x01", "removes repeated spaces")):
        with open(f"{tmp}/other.model", "wb") as file:
            file.write(model + setting)
        with pytest.raises(ValueError, match=fault):
            pieces.Transducer(f"{tmp}/other.model")
