"""Made-up documents with the odd cases every operator has to handle."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "the of and tion ing er on an re in ou ea st nt".split()


def prose(seed: int, n_words: int) -> str:
    """Invented words in sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3]))) for _ in range(n_words)]
    for at in range(0, n_words, 9):
        words[at] = words[at].capitalize()
    return " ".join(words) + "."


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """NULL, empty, blank, one-letter, very long and unusual texts, and repeated ones."""
    long = "\n".join(prose(s, 400) for s in range(150))
    return [None, "", " \t\n\x0b\x0c\r ", "a", "a b", "\n\n\n", "É é x\x1c y", "x" * 100_000, "1 " * 5000,
            long, prose(1, 60), prose(1, 60), "日本語のテキスト 한국어 русский текст", "퟿ \U0001f600‍",
            "AND And and AND And and AND And and AND And and", "it's 'S they'll  'tis '' don't\r\n\r\n  end  "]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents; an extra column has a name that operators use for results."""
    rows = [(i, t, "en", "src" if i % 3 else None, "kept") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines string")
