"""Find benchmark passages in whole texts, also with edits, by q-gram lemma filtering.

A passage of m characters that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with that place, and all of them lie within e
diagonals (text position minus passage position) of one another.  So the
shared q-grams are counted in overlapping bands of diagonals.  Bands with fewer
are dropped without ever losing an occurrence; the rest are verified by an
alignment within the band.

Benchmarks are small beside a corpus.  Their q-gram index is broadcast in
blocks of a fixed number of characters, each compared with all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.texts import mix

Q = 8
EDIT_PERCENT = 10
# Q-grams that occur more often among the passages are left out where enough others remain.
COMMON = 3
LEAST_SHARED = 8
BLOCK_CHARS = 4_000_000
FILTER_BITS = 20
PIECE_CHARS = 1 << 20


def _plain(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of every Q consecutive characters, by doubling."""
    h, step = codes.astype(np.uint64), 1
    while step < Q:
        h = h[:-step] + np.uint64(0x9E3779B97F4A7C15 ** step % 2**64) * h[step:] if len(h) > step else h[:0]
        step *= 2
    return mix(h)


def edits_at(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text`` on diagonals ``low`` to ``high``, and that part's end."""
    width = high - low + 1
    padded = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)  # matches no character
    start, end = max(low, 0), min(low + len(padded), len(text))
    padded[start - low : max(end, start) - low] = text[start:end]
    steps, cost = np.arange(width), np.zeros(width, np.int64)
    for i, c in enumerate(passage.tolist()):
        change = cost + (padded[i : i + width] != c)
        np.minimum(change[:-1], cost[1:] + 1, out=change[:-1])
        cost = np.minimum.accumulate(change - steps) + steps
    k = int(cost.argmin())
    return int(cost[k]), min(max(low + k + len(passage), 0), len(text))


class _Index:
    """The q-grams of a block of passages."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.items = [(i, _codes(p), p) for i, p in passages if len(p) >= Q]
        grams = [_grams(c) for _, c, _ in self.items]
        flat = np.concatenate([*grams, np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([*map(np.arange, map(len, grams)), np.empty(0, np.int64)]).astype(np.int64)
        _, index, times = np.unique(flat, return_inverse=True, return_counts=True)
        # The lemma holds for any choice of q-grams: leave out common ones as far as the edit budget allows.
        lengths = np.array([len(c) for _, c, _ in self.items], np.int64)
        self.edits = np.minimum(lengths * EDIT_PERCENT // 100, (lengths - Q) // Q)
        order = np.lexsort((times[index], item))
        rank = np.arange(len(flat)) - np.searchsorted(item, item)
        order = order[(times[index][order] <= COMMON) | (rank <= Q * self.edits[item] + LEAST_SHARED)]
        self.least = np.bincount(item[order], minlength=len(grams)) - Q * self.edits
        order = order[np.argsort(flat[order], kind="stable")]
        self.grams, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.item, self.at, flat = item[order], at[order], flat[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[flat >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, end, edits)`` of the best occurrence of each passage in a text."""
        codes = _codes(text)
        grams = _grams(codes)
        where = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
        if not len(where):
            return
        hit = np.minimum(np.searchsorted(self.grams, grams[where]), len(self.grams) - 1)
        same = self.grams[hit] == grams[where]
        where, hit = where[same], hit[same]
        times = self.times[hit]
        spot = np.repeat(self.first[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[spot]
        enough = (np.bincount(item, minlength=len(self.least)) >= self.least)[item]
        spot, item, diagonal = spot[enough], item[enough], np.repeat(where, times)[enough] - self.at[spot[enough]]
        if not len(spot):
            return
        # Bands are twice as wide as an occurrence can be and start at half their width.
        half = self.edits[item] + 1
        band = diagonal // half
        keys = (item << 32) + band + (1 << 31)
        keys = np.sort(np.concatenate([keys, keys - 1]))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        found, counts = keys[starts], np.diff(starts, append=len(keys))
        best: dict[int, tuple[int, int]] = {}
        for key in found[counts >= self.least[found >> 32]].tolist():
            i, b = key >> 32, (key & 0xFFFFFFFF) - (1 << 31)
            e, near = int(self.edits[i]), (item == i) & ((band == b) | (band == b + 1))
            if best.get(i, (1,))[0] == 0 or len(np.unique(self.at[spot[near]])) < self.least[i]:
                continue  # found without edits, or a few q-grams that the text repeats
            low, high = b * (e + 1) - e, (b + 2) * (e + 1) - 1 + e
            _, passage, plain = self.items[i]
            exact = text.find(plain, max(low, 0), max(high, 0) + len(passage))
            edits, end = (0, exact + len(passage)) if exact >= 0 else edits_at(passage, codes, low, high)
            if edits <= e:
                best[i] = min(best.get(i, (edits, end)), (edits, end))
        for i, (edits, end) in best.items():
            yield self.items[i][0], end, edits


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages that occur in texts: ``doc_id``, ``item_id``, ``edits``, and the ``position`` after the passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Case and white space do not count.  Up to EDIT_PERCENT of a
    passage's characters may be edited, less for short passages; those under Q
    characters say too little and are never found.  Null and empty texts match
    nothing.  Positions refer to the text with single blanks.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(_Index(sorted((r["item_id"], _plain(r["text"])) for r in rows)))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                out = []
                for doc, text in zip(b["doc_id"], b["text"], strict=True):
                    plain, hits = _plain(text), {}
                    longest = 2 * max((len(c) for _, c, _ in index.value.items), default=0)
                    for at in range(0, len(plain), PIECE_CHARS):
                        for item, end, edits in index.value.search(plain[at : at + PIECE_CHARS + longest]):
                            hits[item] = min(hits.get(item, (edits, at + end)), (edits, at + end))
                    out += [(doc, item, edits, end) for item, (edits, end) in hits.items()]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "edits", "position"])

        known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return known.mapInPandas(run, "doc_id long, item_id long, edits int, position long")

    return reduce(DataFrame.unionByName, map(search, range(blocks)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage; other columns pass through."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_found"), "left_anti")
