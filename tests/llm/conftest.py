"""Rows for the corpus operators: made-up documents with everything that real tables get wrong."""

from __future__ import annotations

import os
import random

import pytest

#: ``row`` and ``document`` clash with names that operators use inside.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `row` int, document string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Texts of invented words, with copies, near copies, shared passages and repeated lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioustrnlé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            text = rng.choice(texts)
        elif texts and kind < 0.4:
            parts = rng.choice(texts).split(" ")
            parts[rng.randrange(len(parts))] = "x" + str(i)
            text = " ".join(parts)
        else:
            text = "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6)))
            text += f"\n{passage}" if kind > 0.85 else ""
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """300 usual documents, then NULL and empty texts, white space, signs, a very long text and repeated rows."""
    texts = made_up_texts(300) + [None, "", " \n\t ", "...", "  two words  ", "▁ mark", "so\x00 odd", "long word " * 60_000]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, None, 0, "d") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], rows[300]]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
