"""SentencePiece encoding and decoding by shortest paths through a transducer.

The model file compiles into arcs: the normaliser turns spaces into the mark ``▁``, each
piece reads its characters and writes its id, and a character without a piece writes the
ids of its UTF-8 bytes. A byte-pair model also ranks its merges, and that rank lives in the
states: a piece may follow another only if merging the text of both gives the two of them
again. Composed with an input, this leaves one arc at most into each place of the text, so
the shortest path in the tropical semiring is found in one pass, and it is what merging
the whole text would give.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulefold.llm.frames import with_text
from rulefold.llm.words import SLICE_BYTES, SpanEncoder, gather, text_slices

MARK = "▁"
#: Pairs of pieces of which a worker remembers whether they may follow each other.
PAIRS = 131_072


def message_fields(message: bytes) -> dict[int, list]:
    """The fields of a protocol buffer message by number, each with its values in order."""
    found, at = defaultdict(list), 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value, shift, more, at = value | (message[at] & 127) << shift, shift + 7, message[at] > 127, at + 1
            if not more:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            found[key >> 3].append(number())
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found[key >> 3].append(message[at : at + size])
            at += size
    return found


def refuse_unsupported(model: SentencePieceProcessor) -> None:
    """Raise ValueError unless merging ranked pairs of the text as it stands gives the model's ids.

    Field numbers and defaults are those of SentencePiece's model file format.
    """
    parts = message_fields(model.serialized_model_proto())
    trainer, normalizer = (message_fields(b"".join(parts[i])) for i in (2, 3))
    last = lambda fields, i, default: fields[i][-1] if fields[i] else default
    faults = {
        "it is not a byte-pair model": last(trainer, 3, 1) != 2,
        "it has no byte fallback": not last(trainer, 35, 0),
        "it marks spaces after words": last(trainer, 24, 0),
        "it rewrites characters": last(normalizer, 2, b""),
        "it adds no space in front": not last(normalizer, 3, 1),
        "it removes repeated spaces": last(normalizer, 4, 1),
        "it does not mark spaces": not last(normalizer, 5, 1),
        "it has pieces that are never split": any(last(message_fields(piece), 3, 1) == 4 for piece in parts[1]),
    }
    if found := [fault for fault, holds in faults.items() if holds]:
        raise ValueError(f"unsupported SentencePiece model: {', '.join(found)}")


class Transducer:
    """A compiled byte-pair SentencePiece model with byte fallback and the identity normaliser."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        refuse_unsupported(model)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.arcs = {p for p in self.ids if len(p) == 1 or self.merged(p) == [p]}
        #: The longest piece that begins with three given characters.
        self.reach = {p[:3]: len(p) for p in sorted(self.arcs, key=len) if len(p) > 2}
        self.run = max(len(p) for p in self.arcs if not p.strip(MARK))
        self.follows = lru_cache(PAIRS)(lambda a, b: self.merged(a + b) == [a, b])

        self.words = SpanEncoder(lambda words: [self.path(w) for w in words])

        text = [b""] * size
        for piece, i in self.ids.items():
            text[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            text[i] = bytes([byte])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(x) for x in text])))

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-scored piece first and the leftmost of equals, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def shortest(self, text: str) -> list[str]:
        """The pieces of a text without runs of marks.

        One path at most enters each place, so the search never returns to a place that it left.
        """
        pieces, at, longest, n, closed = [], 0, len(text), len(text), set()
        arcs, reach, follows = self.arcs, self.reach, self.follows
        while at < n:
            for size in range(min(longest, n - at, reach.get(text[at : at + 3], 2)), 0, -1):
                piece = text[at : at + size]
                if (size == 1 or piece in arcs) and at + size not in closed and (not at or follows(pieces[-1], piece)):
                    pieces.append(piece)
                    at, longest = at + size, n
                    break
            else:
                closed.add(at)
                longest = len(pieces.pop()) - 1
                at -= longest + 1
        return pieces

    def path(self, word: str) -> list[int]:
        """Ids of a word with the spaces before it."""
        pieces = []
        word = word.replace(" ", MARK)
        for part in [word] if word.rfind(MARK) <= 0 else re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", word):
            rest = part.lstrip(MARK)
            marks, own = len(part) - len(rest), []
            if rest:
                own = self.shortest(part[max(0, marks - 1) :])
                marks = max(0, marks - 1)
                if marks and own[0] == MARK:
                    own, marks = own[1:], marks + 1
            # Marks merge last and from the left, so a long run is full pieces and a remainder.
            if marks:
                pieces += [MARK * self.run] * (marks // self.run) + self.merged(MARK * (marks % self.run))
            pieces += own
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds; each different word is looked up once."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        # A mark in the text itself, which ends in byte 81, joins the spaces after it.
        space = data == 0x20
        first = np.append(False, space[1:] & ~space[:-1] & (data[:-1] != 0x81))
        first[offsets[:-1][full]] = True
        start = np.flatnonzero(first)
        ids, ends = self.words(data, start, np.append(start[1:], len(data)))
        return ids, ends[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The texts of lists of ids, without the space that encoding puts first."""
        text, ends = gather(self.text, self.bounds, ids)
        text, ends = text.tobytes(), ends[bounds].tolist()
        return [text[a:b].removeprefix(b" ") for a, b in zip(ends[:-1], ends[1:])]


@cache
def compiled(model_file: str) -> Transducer:
    """The transducer of a model file, compiled once in each worker."""
    return Transducer(model_file)


def _encoder(model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = compiled(model_file)
        for batch in batches:
            for at, to in text_slices(batch["text"], 4 * SLICE_BYTES):
                texts = batch["text"].slice(at, to - at)
                ids, bounds = model.encode(texts)
                same = [a == (b.as_py() or b"") for a, b in zip(model.decode(ids, bounds), texts.cast(pa.binary()))]
                yield pa.record_batch([batch["document"].slice(at, to - at), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(same, pa.bool_())], ["document", "ids", "round_trip"])

    return encode


def encode_pieces(documents: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Encode each whole text: ``document``, a struct of the columns named in ``keep``, and its ``ids``.

    ``round_trip`` tells whether decoding the ids gives the text again. The ids equal those of the SentencePiece library for the same byte-pair model; no
    begin or end ids are added. NULL and empty texts have no ids. Repeated rows are encoded
    alike, and an empty table gives an empty result. All executors must have the model file.
    A model of another kind, or one that rewrites texts, is refused.
    """
    rows = with_text(documents, keep)
    return rows.mapInArrow(_encoder(model_file), rows.select("document", F.expr("cast(array() as array<int>)").alias("ids"), F.lit(True).alias("round_trip")).schema)


def _decoder(model_file: str, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = compiled(model_file)
        for batch in batches:
            step = 500
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids = part["ids"].fill_null([])
                first = ids.offsets.to_numpy()
                texts = model.decode(ids.values.to_numpy(zero_copy_only=False)[first[0] : first[-1]], first - first[0])
                yield pa.RecordBatch.from_pydict({c: part[c] for c in part.schema.names} | {column: pa.array([x.decode(errors="replace") for x in texts], pa.string())})

    return decode


def decode_pieces(encoded: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """Add the text of each row's ``ids`` as ``column``.

    Decoding returns the encoded text, but for the character ``▁`` in it, which the model
    cannot tell from a space. NULL or no ids give an empty text, control ids give none.
    """
    schema = encoded.withColumn(column, F.lit("")).schema
    return encoded.mapInArrow(_decoder(model_file, column), schema)


def model_path(model_file: str | None = None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them returns its text."""
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path(model_file), ["doc_id"])
    return encoded.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids")
