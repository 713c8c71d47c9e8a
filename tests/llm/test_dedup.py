"""Passage, line and near-duplicate removal against brute-force versions."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rulefold.llm import line_dedup, near_dedup, substring_dedup
from rulefold.llm.components import connected_components


def unique_rows(frame):
    return {(r.doc_id, r.text or "") for r in frame.select("doc_id", "text").collect()}


def test_passages_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 20_000)
    rows = documents.dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for doc_id, text in sorted(unique_rows(rows)):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = b" ".join(w for w, g in zip(words, gone) if not g).decode()
    got = substring_dedup.remove_repeated_passages(rows).collect()
    assert {r.doc_id: r.kept_text for r in got} == expected
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)
    assert any(r.n_removed for r in got)


def test_repeated_rows_keep_one_whole_copy(documents):
    text = " ".join(map(str, range(30)))
    rows = documents.limit(3).select(F.lit(None).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    assert sorted(r.n_removed for r in substring_dedup.remove_repeated_passages(rows).collect()) == [0, 30, 30]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] if len(b) - len(a) <= 1 else False


def test_lines_match_brute_force(spark):
    base = "the quick brown fox jumps over"
    texts = [f"{base}\nshort\n\nabc", f"{base[:-1]}\n{base}!\nshort\nshirt", f"thé{base[3:]}", f"x{base[:-1]}\n {base}\n\n", base.replace("quick", "slow"), None, "", base[:19], base[:20], f"{base[:18]}!", "a\nb\n\nab\nxyz", "é\nxy\nxz\nabd"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            near = [x for x in earlier if x.strip() and (x == line or one_edit(x, line))]
            if not near or not line.strip():
                kept.append(line)
            earlier.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    got = line_dedup.remove_repeated_lines(frame, ["doc_id"]).collect()
    assert {r.document.doc_id: r.text for r in got} == expected


def test_a_text_of_many_similar_lines_is_split_once(spark):
    text = "\n".join(f"entry number {i:05d} done" for i in range(20_000))
    frame = spark.createDataFrame([(1, text), (2, "entry number 1999 done\nanother line")], "doc_id long, text string")
    started = time.monotonic()
    got = {r.document.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame, ["doc_id"]).collect()}
    assert got == {1: "entry number 00000 done", 2: "another line"}
    assert time.monotonic() - started < 60


def test_lines_of_odd_rows(documents):
    got = line_dedup.remove_repeated_lines(documents, documents.columns)
    assert got.count() == documents.count()
    assert got.select("document.*").columns == documents.columns
    assert got.where("text is null and n_lines = 0").count() == 2


def test_near_duplicates_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP_BYTES", 8_000)  # so that groups are split into blocks
    sets = {}
    for doc_id, text in unique_rows(documents):
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    holders = defaultdict(list)
    for i in sorted(sets):
        for j, n in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    got = near_dedup.near_duplicate_components(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), find(i)) for i in sets}


def test_a_hot_group_is_sent_in_proportion_to_its_size(spark, monkeypatch):
    """One long text with one word changed in each copy, and a few that differ more: all in the same bands."""
    words = [f"w{i}" for i in range(120)]
    changed = lambda i, n: " ".join(f"x{i}" if at in {(i * 7 + 31 * j) % 120 for j in range(n)} else w for at, w in enumerate(words))
    rows = [(i, changed(i, 1)) for i in range(400)] + [(400 + i, changed(i, 3)) for i in range(5)]
    sent, compare = [], near_dedup._compare
    monkeypatch.setattr(near_dedup, "GROUP_BYTES", 30_000)
    monkeypatch.setattr(near_dedup, "_compare", lambda members, percent: sent.append(members.agg(F.sum(F.size("others"))).first()[0] or 0) or compare(members, percent))
    got = near_dedup.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert len(rows) <= sent[0] < 2 * len(rows) and sent[1] < near_dedup.BANDS * 2 * len(rows)


def test_dropping_pairs_follows_the_posterior():
    fewest = [near_dedup.fewest_matches(n, 0.8, 1e-6) for n in (25, 75, 150)]
    assert fewest == sorted(fewest) and fewest[-1] < 0.8 * 150
    assert near_dedup.fewest_matches(150, 0.8, 0.5) in (119, 120, 121)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_empty_tables(documents):
    none = documents.where("false")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert line_dedup.remove_repeated_lines(none, ["doc_id"]).count() == 0
    assert near_dedup.near_duplicate_components(none).count() == 0
