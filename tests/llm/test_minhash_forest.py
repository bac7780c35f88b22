"""Near duplicates against the comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from registry_lake.llm import minhash_forest
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_odd_rows_equal_all_pairs(docs, nothing, texts):
    for width in (2, 5):
        got = minhash_forest.near_duplicates(docs, width).collect()
        assert len(got) == len(texts) + 1
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups(dict(enumerate(texts)), width)
    assert minhash_forest.near_duplicates(nothing).count() == 0


def test_groups_of_edited_copies_equal_all_pairs(spark):
    """Each group has one text and copies with more and more changed words, some barely similar to it."""
    pick, texts = random.Random(7), {}
    for g in range(25):
        base = prose(500 + g, pick.choice([8, 60, 300])).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy * len(base) // 120):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
            texts[100 * copy + g] = " ".join(words)
    got = minhash_forest.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups(texts, 2)


def test_edited_copies_that_only_their_source_links_are_one_group(spark):
    """Every copy is barely similar to the one text it comes from, and to no other copy."""
    pick, texts = random.Random(11), {0: prose(900, 200)}
    base = texts[0].split()
    for copy in range(1, 250):
        words = list(base)
        for at in pick.sample(range(0, len(base), 2), 10):
            words[at] = f"new{copy}x{at}"
        texts[copy] = " ".join(words)
    got = minhash_forest.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups(texts, 2)
