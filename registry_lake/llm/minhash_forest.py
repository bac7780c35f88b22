"""Near-duplicate documents by an LSH forest: several sorted orders of MinHash signatures.

Every document has a signature of MinHash values, dealt over a number of
orders.  In each order, documents are sorted by their values, so that those
with the longest common prefix are neighbours.  How deep that prefix is
follows from the region: where many documents look alike, neighbours share
many values; elsewhere the first one is enough.  No depth is set in advance,
and no group of documents is ever compared pair by pair.

A document's candidates are its nearest neighbours and, of a wider
neighbourhood, the one whose sketch agrees best.  First each document is
compared with its best candidate.  Candidates that this leaves in different
groups are then compared too, and so is each with the hub of the other's group,
which has the most keys that are the commonest of the group.  In a large group of
edited copies, the text that they all come from is seldom a neighbour, but it is
the hub.  Every link is confirmed on the full sets of shingles.

Documents with equal sets are one from the start.  Other links are found with
a probability, which grows with the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.store import stored
from registry_lake.llm.texts import SHINGLE_WORDS, mix, shingles
from registry_lake.operators.graph import connected_components

ORDERS = 16
# Values of 16 bits by which each order sorts.
DEPTH = 8
NEIGHBOURS = 3
NEIGHBOURHOOD = 32

_FACTORS = np.random.default_rng(12).integers(1, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(tokens: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingles that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 1 << 12):
        least = np.minimum(least, (tokens[start : start + (1 << 12), None] * _FACTORS).min(0))
    return mix(least)


def _entries(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size and identity of its set, a sketch of one bit per MinHash value, and its keys in all orders."""

    def entry(text: str | None) -> tuple:
        tokens = shingles(text, width)
        if not len(tokens):
            return 0, None, None, None, None
        values = signature(tokens)
        same = [(tokens * np.uint64(odd)) ^ (tokens >> np.uint64(29)) for odd in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93)]
        identity = [int(mix(x).sum().astype(np.int64)) for x in same]
        keys = (values >> np.uint64(48)).astype(">u2").tobytes()
        step = 2 * DEPTH
        return len(tokens), *identity, np.packbits((values & np.uint64(1)).astype(np.uint8)).tobytes(), [keys[k : k + step] for k in range(0, len(keys), step)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = pd.DataFrame([entry(t) for t in b["text"]], columns=["n", "set_a", "set_b", "sketch", "keys"])
            yield rows.astype({"set_a": "Int64", "set_b": "Int64"}).assign(doc_id=b["doc_id"].to_numpy())

    return docs.mapInPandas(run, "n long, set_a long, set_b long, sketch binary, keys array<binary>, doc_id long")


def _least_agreement(percent: int) -> float:
    """So many bits of two sketches agree at least if their sets are similar enough; four deviations below the mean."""
    bits, share = len(_FACTORS), (1 + percent / 100) / 2
    return bits * share - 4 * np.sqrt(bits * share * (1 - share))


def _candidates(kept: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, agreement)`` of neighbours in any order that may be similar enough."""
    rows = kept.select("doc_id", "n", "sketch", F.posexplode("keys").alias("place", "key"))
    ordered = rows.repartitionByRange("place", "key", "doc_id").sortWithinPartitions("place", "key", "doc_id")
    least = _least_agreement(percent)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for b in batches:
            both = b if before is None else pd.concat([before, b], ignore_index=True)
            held = len(both) - len(b)
            before = both.tail(NEIGHBOURHOOD)
            doc, n = both["doc_id"].to_numpy(), both["n"].to_numpy()
            head = both["place"].to_numpy() << 16 | np.frombuffer(b"".join(both["key"]), ">u2")[::DEPTH]
            sketch = np.frombuffer(b"".join(both["sketch"]), np.uint64).reshape(len(both), -1)
            agreement = np.full((NEIGHBOURHOOD, len(both)), -1)
            for k in range(1, min(NEIGHBOURHOOD, len(both) - 1) + 1):
                x, y = slice(k, None), slice(None, -k)
                equal = len(_FACTORS) - np.bitwise_count(sketch[x] ^ sketch[y]).sum(1, dtype=np.int64)
                possible = (head[x] == head[y]) & (doc[x] != doc[y]) & (equal >= least)
                possible &= 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
                agreement[k - 1, x] = np.where(possible, equal, -1)
            agreement[:, :held] = -1
            chosen = np.zeros_like(agreement, bool)
            chosen[:NEIGHBOURS] = True
            chosen[agreement.argmax(0), np.arange(len(both))] = True
            back, at = np.nonzero(chosen & (agreement >= 0))
            one, other = doc[at], doc[at - back - 1]
            yield pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other), "agreement": agreement[back, at]})

    return ordered.mapInPandas(scan, "a long, b long, agreement int").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs whose full sets of shingles are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            links = []
            for a, b, x, y in batch[["a", "b", "x", "y"]].itertuples(index=False):
                if b != last:
                    last, known = b, shingles(y, width)
                own = shingles(x, width)
                common = len(np.intersect1d(own, known, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(known) - common):
                    links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"])

    one, other = (texts.select(F.col("doc_id").alias(i), F.col("text").alias(t)) for i, t in (("a", "x"), ("b", "y")))
    return pairs.select("a", "b").join(one, "a").join(other, "b").mapInPandas(compare, "a long, b long")


def _with_hubs(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """``groups`` with the ``hub`` of each group, the document with the most keys that are their order's commonest there."""
    keys = groups.join(classes.select(F.col("doc_id").alias("node"), F.posexplode("keys").alias("place", "key")), "node")
    times = keys.groupBy("component", "place", "key").agg(F.count("*").alias("times"))
    common = times.groupBy("component", "place").agg(F.max(F.struct("times", "key")).alias("most")).select("component", "place", "most.key")
    typical = keys.join(common, ["component", "place", "key"]).groupBy("component", "node").agg(F.count("*").alias("times"))
    hubs = typical.groupBy("component").agg(F.max_by("node", F.struct("times", -F.col("node"))).alias("hub"))
    return groups.join(hubs, "component")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """Per document its ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    ``docs`` has ``doc_id``, which tells documents apart, and ``text``; other
    columns are ignored.  Two documents link when their sets of ``width``-word
    shingles overlap in ``percent`` of the union or more.  A text with fewer
    words is one shingle.  A text without words, or null, has no shingle and
    links with nothing.  Repeated rows give repeated results; an empty table
    gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    entries = stored(_entries(docs, width), "entries")
    first = F.min_by(F.struct("doc_id", "n", "sketch", "keys"), "doc_id").alias("first")
    classes = stored(entries.where("n > 0").groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", "first.*"), "classes")

    pairs = stored(_candidates(classes, percent), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Merged at every size: that candidates are few enough to be sent to all tasks holds for small corpora alone.
    texts = stored(docs.join(ends.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    chosen = F.max(F.struct("agreement", F.xxhash64("a", "b"), "a", "b")).alias("best")
    best = pairs.withColumn("end", F.explode(F.array("a", "b"))).groupBy("end").agg(chosen).select("best.a", "best.b").distinct()
    near = stored(_confirmed(best, texts, width, percent), "near-links")

    groups = stored(_with_hubs(connected_components(near, "a", "b"), classes), "groups")
    placed = pairs
    for end in ("a", "b"):
        group = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"), F.col("hub").alias(f"hub_{end}"))
        placed = placed.join(group, end, "left").withColumns({c: F.coalesce(c, end) for c in (f"group_{end}", f"hub_{end}")})
    ends = [F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")) for x in ("a", "hub_a") for y in ("b", "hub_b")]
    apart = placed.where("group_a != group_b").select(F.explode(F.array(*ends)).alias("pair")).select("pair.*").distinct()
    far = _confirmed(stored(apart.join(best, ["a", "b"], "left_anti"), "apart"), texts, width, percent)

    components = connected_components(near.unionByName(far), "a", "b").select(F.col("node").alias("doc_id"), "component")
    found = classes.join(components, "doc_id", "left").select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component"))
    member = entries.select("doc_id", F.col("n").alias("n_shingles"), "set_a", "set_b").join(stored(found, "found"), ["set_a", "set_b"], "left")
    return member.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
