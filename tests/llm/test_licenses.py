"""Licence phrases and templates against plain searches."""

from __future__ import annotations

import re

import pytest

from rulefold.llm.license_templates import TEMPLATES
from rulefold.llm.licenses import PHRASES, Automaton, document_licenses, find_licenses

MIT = re.sub(r'<<var.*?>>', "this software and associated documentation files", re.sub(r"<<(begin|end)Optional>>", "", TEMPLATES["mit"][0]))


def _accepts(template: str, text: str) -> bool:
    words = re.findall(r"\w+", text)
    ids = {w.lower(): h for w in words for h in Automaton(f"{w} a a").places[:1]}
    ends = [sum(map(len, words[: i + 1])) for i in range(len(words))]
    return bool(Automaton(template).find([ids[w.lower()] for w in words], [0, *ends[:-1]], ends))


def test_templates_accept_only_their_mandatory_wording():
    template = 'you may <<beginOptional>>freely <<beginOptional>>and always<<endOptional>><<endOptional>> copy <<var;match=".{0,12}">> for all'
    for text in ("you may copy for all", "X you may freely copy this work FOR ALL x", "you may freely and always copy a b c for all", "you may you may copy for for all"):
        assert _accepts(template, text), text
    for text in ("you may and always copy for all", "you may copy something much longer for all", "you may copy for", "you may x copy for all", "may copy for all"):
        assert not _accepts(template, text), text


@pytest.mark.parametrize("template", ["<<beginOptional>> a b", "a b <<alt;x>>", "a b <<endOptional>>", '<<var;match=".{1,2}">> a b', "a", "a <<beginOptional>>b<<endOptional>> c"])
def test_templates_that_cannot_be_compiled_are_refused(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_phrases_are_found_at_every_place(spark, documents):
    # Made-up notices among made-up texts.
    notices = [
        "Released Under the MIT\nLicense. under the mit license", "(CC-BY-NC) cc by, nc", "Apache License, Version 2.0", "apache licenses version 2",
        "This work is licensed under the GNU General Public License, version 3.", MIT, MIT.replace("free of charge", "for a fee"), "x " * 70_000 + "cc by nc",
    ]
    rows = [(1000 + i, n, None, None, None, 0, "d") for i, n in enumerate(notices)]
    docs = documents.union(spark.createDataFrame(rows, documents.schema))
    found = find_licenses(docs, docs.columns).collect()
    assert sorted(r.document.doc_id for r in found) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    for r in found:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.document.text or ""))
        want = [(label, i, i + len(p)) for phrase, label in PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
        assert r.n_words == len(words) and sorted(map(tuple, r.phrases)) == sorted(want)
    quoted = {r.document.doc_id: {x.label for x in r.licenses} for r in found if r.licenses}
    assert quoted == {1004: {"gpl-3"}, 1005: {"mit"}}


def test_document_licenses_are_derived_from_the_spans(spark, tmp):
    rows = [(1, "cc by nc or: under the MIT license; licensed under the GNU General Public License version 2"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:8] for r in document_licenses(spark, tmp).collect()}
    assert got[1] == (17, 2, 0, 4, "cc-by-nc,mit", "cc-by-nc,gpl-2,mit", 15 / 17)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)


def test_an_empty_table_has_no_licenses(spark, documents):
    assert find_licenses(documents.limit(0), ["doc_id"]).count() == 0
