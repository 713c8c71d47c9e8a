"""The corpus queries column by column against plain versions over the smallest tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from rulefold.llm import decontamination, near_dedup, quality, substring_dedup, token_files, warc


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def columns(frame, names):
    return sorted(map(tuple, frame.select(*names.split()).collect()))


def digest(text: bytes | str) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_repeated_passages(spark, root, texts):
    seen, want = set(), []
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone[i : i + 20] |= window in seen
            seen.add(window)
        want.append((doc_id, len(words), int(gone.sum()), digest(b" ".join(w for w, g in zip(words, gone) if not g))))
    assert columns(substring_dedup.documents_without_repeated_passages(spark, root), "doc_id n_words n_removed kept_sha256") == want


def test_near_duplicates(spark, root, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    want = [(i, len(sets[i]), component[i], component[i] == i) for i in sorted(sets)]
    assert columns(near_dedup.near_duplicate_documents(spark, root), "doc_id n_shingles component_id kept") == want


def test_benchmark_passages(spark, root, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = defaultdict(set)
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        words = split(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[i : i + 10])].add(str(r.item_id))
    sizes, want = {len(w) for w in items}, []
    for doc_id, text in sorted(texts.items()):
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := items.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        want.append((doc_id, len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    assert columns(decontamination.contaminated_documents(spark, root), "doc_id n_words n_hit n_items items_sha256 contaminated") == want


def test_token_files(spark, root, texts, tokenizer_dir):
    tokenizer, start, want = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), 0, []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert columns(token_files.document_tokens(spark, root), "doc_id start n_tokens ids_crc32") == want


def test_quality_counts(spark, root, texts):
    want = []
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, lines = Counter(windows), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {at for i, w in enumerate(windows) if times[w] > 1 for at in range(i, i + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    got = quality.document_quality(spark, root)
    assert columns(got, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed") == want
    assert got.where("base_failed and kept").count() == 0


def test_archived_pages(spark, root):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    newest = {}
    for page_id, payload in sorted(payloads.items()):
        newest[payload] = page_id
    want = []
    for page_id, payload in sorted(payloads.items()):
        target = newest[payload] if len(payload) >= 1000 and newest[payload] != page_id else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if target is None else "revisit", target))
    got = warc.archived_pages(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want
