"""Licences named or quoted in documents.

Short phrases are looked up as they stand. Whole licence texts and notices come as
templates with optional and replaceable regions. Each template is compiled into an
automaton over words, which accepts exactly the texts that keep its mandatory wording.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.llm.frames import with_text
from rulefold.llm.license_templates import TEMPLATES
from rulefold.llm.words import NOT_ALNUM, Words, covered, spans_hash, text_slices

#: Phrases that name a licence.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: A template is tried on texts that hold this many of its mandatory words in a row.
ANCHOR_WORDS = 2

FOUND = "n_words long, n_covered long, phrases array<struct<label:string,start:int,end:int>>, licenses array<struct<label:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_MARKUP = re.compile(r"<<(.*?)>>", re.S)
_LENGTHS = re.compile(r'match="\.\{(\d+),(\d+)\}"')


def _word_hashes(text: str) -> np.ndarray:
    return Words(pa.array([text]), NOT_ALNUM, fold_case=True).hashes()


class Region(NamedTuple):
    """A place for any words that take at most ``most`` bytes, from the start of the first to the end of the last."""

    most: int


class Automaton:
    """Places in a row, each for one word or a region, and where to go on from each.

    ``after[i]`` are the places that may come next once all before place i are done:
    i itself and whatever follows optional regions that begin there.
    """

    def __init__(self, template: str):
        self.places: list[int | Region] = []
        optional: list[tuple[int, int]] = []
        opened: list[int] = []
        for i, part in enumerate(_MARKUP.split(template)):
            kind = part.split(";")[0]
            if i % 2 == 0:
                self.places += _word_hashes(part).tolist()
            elif kind == "beginOptional":
                opened.append(len(self.places))
            elif kind == "endOptional" and opened:
                optional.append((opened.pop(), len(self.places)))
            elif kind == "var" and (lengths := _LENGTHS.search(part)):
                if lengths[1] == "0":
                    optional.append((len(self.places), len(self.places) + 1))
                self.places.append(Region(int(lengths[2])))
            else:
                raise ValueError(f"not understood in a licence template: <<{part}>>")
        if opened:
            raise ValueError("an optional region of a licence template has no end")
        n = len(self.places)
        self.after = [{i} for i in range(n + 1)]
        for i in range(n, -1, -1):
            for begin, end in optional:
                if begin == i < end:
                    self.after[i] |= self.after[end]
        self.anchor = self._anchor(optional)
        if n in self.after[0] or any(isinstance(self.places[p], Region) for p in self.after[0]):
            raise ValueError("a licence template begins with a mandatory or an optional word")
        self.heads = {self.places[p] for p in self.after[0]}

    def _anchor(self, optional: Sequence[tuple[int, int]]) -> int:
        """The hash of the last ``ANCHOR_WORDS`` mandatory words in a row; every accepted text holds them."""
        fixed = [not isinstance(p, Region) and not any(a <= i < b for a, b in optional) for i, p in enumerate(self.places)]
        breaks = {x for span in optional for x in span}
        for i in range(len(self.places) - ANCHOR_WORDS, -1, -1):
            to = i + ANCHOR_WORDS
            if all(fixed[i:to]) and not breaks.intersection(range(i + 1, to)):
                return int(spans_hash(np.array(self.places[i:to], np.uint64), np.array([0]), np.array([ANCHOR_WORDS]))[0])
        raise ValueError(f"a licence template needs {ANCHOR_WORDS} mandatory words in a row")

    def find(self, words: list[int], start: list[int], end: list[int]) -> list[tuple[int, int]]:
        """The spans of words accepted, one after the other; each ends as soon as it can."""
        found, last = [], len(self.places)
        active: dict[int, tuple[int, int]] = {}  # place: first word of the match, first word at the place
        for i, word in enumerate(words):
            if not active and word not in self.heads:
                continue
            reached: dict[int, tuple[int, int]] = {}
            for p, (begin, entered) in [*active.items(), *((p, (i, i)) for p in self.after[0])]:
                place = self.places[p]
                if isinstance(place, Region):
                    if end[i] - start[entered] > place.most:
                        continue
                    if p not in reached or reached[p][1] < entered:
                        reached[p] = begin, entered
                elif place != word:
                    continue
                for q in self.after[p + 1]:
                    if q not in reached or reached[q][1] <= i:
                        reached[q] = begin if q not in reached else min(begin, reached[q][0]), i + 1
            if last in reached:
                found.append((reached[last][0], i + 1))
                reached = {}
            active = reached
        return found


def _scanner(phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    named = [(label, Automaton(text)) for label, texts in templates.items() for text in texts]
    lengths: dict[int, dict[int, str]] = {}
    for phrase, label in phrases.items():
        h = _word_hashes(phrase)
        lengths.setdefault(len(h), {})[int(spans_hash(h, np.array([0]), np.array([len(h)]))[0])] = label

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text"]):
                part = batch.slice(at, to - at)
                words = Words(part["text"], NOT_ALNUM, fold_case=True)
                h, rows = words.hashes(), words.rows
                spoken: list[list] = [[] for _ in range(len(part))]
                quoted: list[list] = [[] for _ in range(len(part))]
                for n, labels in lengths.items():
                    first, end, row = words.windows(n)
                    whole = spans_hash(h, first, end)
                    for k in np.flatnonzero(np.isin(whole, np.array(list(labels), np.uint64))).tolist():
                        begin = int(first[k] - rows[row[k]])
                        spoken[row[k]].append((labels[int(whole[k])], begin, begin + n))
                first, end, row = words.windows(ANCHOR_WORDS)
                grams = spans_hash(h, first, end)
                anchored = np.isin(grams, np.array([a.anchor for _, a in named], np.uint64))
                held: dict[int, set[int]] = {}
                for r, gram in zip(row[anchored].tolist(), grams[anchored].tolist()):
                    held.setdefault(r, set()).add(gram)
                for r, anchors in held.items():
                    mine = slice(rows[r], rows[r + 1])
                    text = h[mine].tolist(), words.start[mine].tolist(), words.end[mine].tolist()
                    quoted[r] = [(label, a, b) for label, automaton in named if automaton.anchor in anchors for a, b in automaton.find(*text)]
                spans = [(a + rows[r], b + rows[r]) for r in range(len(part)) for _, a, b in spoken[r] + quoted[r]]
                inside = covered(*np.array(spans, np.int64).reshape(-1, 2).T, len(words))
                total = np.concatenate(([0], np.cumsum(inside)))[rows]
                lists = [pa.array([[{"label": x, "start": a, "end": b} for x, a, b in sorted(set(row), key=lambda s: s[1:] + s[:1])] for row in found], _SPANS) for found in (spoken, quoted)]
                yield pa.RecordBatch.from_arrays([part["document"], pa.array(np.diff(rows)), pa.array(np.diff(total)), *lists], ["document", "n_words", "n_covered", "phrases", "licenses"])

    return scan


def find_licenses(
    documents: DataFrame, keep: list[str], phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, Sequence[str]] = TEMPLATES,
) -> DataFrame:
    """Find the licences that each document names or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
    Returns ``document``, a struct of the columns named in ``keep``, with ``n_words``,
    ``phrases`` (every place where the words of one of ``phrases`` stand in a row),
    ``licenses`` (the spans that one of ``templates`` accepts) and ``n_covered``, the number
    of words in any of these spans. Spans are word intervals, end exclusive, in order.

    A NULL or empty text has no words and no licences. Repeated rows are scanned alike and
    all returned; an empty table gives an empty result. Texts are scanned whole.
    """
    document = with_text(documents, keep)
    schema = StructType([document.schema["document"], *StructType.fromDDL(FOUND)])
    return document.mapInArrow(_scanner(phrases, templates), schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences of every document: those of known phrases, and with those of whole notices and texts.

    ``score`` is the share of a document's words that belong to licence wording.
    """
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    names = F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",")
    every = F.array_join(F.array_sort(F.array_union("phrases.label", "licenses.label")), ",")
    return found.select(
        "document.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        names.alias("base_labels"), every.alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"), "licenses",
    )
