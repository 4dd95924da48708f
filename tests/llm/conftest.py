"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, score double"


def made_up_texts() -> dict[int, str | None]:
    """Prose of invented words with equal, nearly equal and shared passages."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    texts: dict[int, str | None] = {k: prose(rng.randint(30, 200)) for k in range(40)}
    passage = prose(33)
    for k in range(40, 48):
        texts[k] = f"{prose(20)} {passage}\n{prose(25)}"
    base = prose(150).split()
    for k in range(48, 60):  # near copies, some too far from each other to link directly
        own = list(base)
        for place in rng.sample(range(150), k=(k - 48) // 2):
            own[place] = prose(1) + "x"
        texts[k] = " ".join(own)
    texts |= {60: texts[3], 61: texts[3], 62: None, 63: "", 64: " \t\n ", 65: "one", 66: "One", 67: "a b c d", 68: "x" * 50_000}
    texts |= {69: prose(9000), 70: (passage + " ") * 4, 71: "é 😀 <|endoftext|> it's  fine...", 72: "to be " * 300}
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts, among columns whose names clash with those of results."""
    rows = [(k, t, None, None, None, "clash", 9.0) for k, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
