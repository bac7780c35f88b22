"""Small tables with every odd kind of row; their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n long, class string, row string"


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Made-up words in lines of ``per_line``."""
    pick = random.Random(seed)
    out = ["".join(pick.choice(["ba", "ko", "ri", "tu", "se", "mon"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + per_line]) + "." for i in range(0, words, per_line))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank and very long texts, copies, near copies and repeated lines."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    return [None, "", " \n\t ", "one", "A b c d", "a B  c d", base, base, near, prose(2, 120) + "\n" + base, "x" * 200_000, prose(3, 30_000), "é ü\x0bß\n\n\n\nz", prose(4, 60)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with null columns, columns of clashing names, and one row twice."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", None, i, "c", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], COLUMNS)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
