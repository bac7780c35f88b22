"""Similarity join of whole documents on their word shingles (Jaccard), by vertical partitioning.

Shingles have one global order: rare ones first, by the counts of a fixed-size
sketch.  The order is cut into fragments.  The first fragment of a document,
its rare end, is just long enough that two linked documents share a shingle
there; it finds the candidates.  For these, the overlap of every further
fragment is counted on its own and the counts are summed per pair, so that no
task needs two whole documents of any length.

Groups of copies never become all their pairs.  Shingles that the same
documents have in their first fragments count as one with a weight, so a passage
costs one row per document however long it is.  Documents with equal shingle
sets are one class.  Then each class is compared with the smallest id of every
candidate group (a star), and only what stars leave apart is paired.  No limit
applies to partners or candidates: the result is that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.sketch import cell_levels
from registry_lake.llm.store import stored
from registry_lake.llm.texts import SHINGLE_WORDS, shingles
from registry_lake.operators.graph import connected_components

FRAGMENTS = 8
# Longs of the parity signature, whose differing bits never outnumber the differing shingles.
SIGNATURE = 4


def _signature(tokens: np.ndarray) -> np.ndarray:
    bits = np.bincount((tokens & np.uint64(64 * SIGNATURE - 1)).astype(np.int64), minlength=64 * SIGNATURE) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _entries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and identity of its set, its signature and its first fragment in the global order."""
    levels = docs.sparkSession.sparkContext.broadcast(cell_levels(docs, lambda text: shingles(text, width)))

    def entry(text: str | None) -> tuple:
        tokens = shingles(text, width)
        n = len(tokens)
        if not n:
            return 0, None, None, None, None
        level = levels.value[tokens >> np.uint64(64 - (len(levels.value) - 1).bit_length())]
        first = n - -(-percent * n // 100) + 1
        order = np.lexsort((tokens, level))[:first]
        keys = [int((tokens * np.uint64(odd)).sum().astype(np.int64)) for odd in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93)]
        mixed = np.bitwise_xor.reduce((tokens ^ (tokens >> np.uint64(23))) * np.uint64(0xA0761D6478BD642F))
        return n, keys[0] ^ int(mixed.astype(np.int64)), keys[1], _signature(tokens), tokens[order].view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = pd.DataFrame([entry(t) for t in b["text"]], columns=["n", "set_a", "set_b", "signature", "tokens"])
            yield rows.astype({"set_a": "Int64", "set_b": "Int64"}).assign(doc_id=b["doc_id"].to_numpy())

    schema = "n long, set_a long, set_b long, signature array<long>, tokens array<long>, doc_id long"
    return docs.mapInPandas(run, schema)


def _enough(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether documents of these sizes can link if their first fragments share no more than ``shared`` shingles.

    A link needs an overlap of p / (100 + p) of both sizes together, and no
    more than the rest of a document can follow its first fragment.
    """
    rest = F.ceil(percent * F.greatest(n_a, n_b) / 100) - 1
    return (100 + percent) * (shared + rest) >= percent * (n_a + n_b)


def _meetings(left: DataFrame, right: DataFrame, same: Column, percent: int) -> DataFrame:
    """``(a, b, n_a, n_b, weight)`` for every two rows for one shingle whose documents may link.

    The overlap that a link needs bounds the ratio of the sizes and the number
    of differing bits of the signatures.
    """
    both = F.col("l.n") + F.col("r.n")
    differing = sum(F.bit_count(F.col(f"l.s{k}").bitwiseXOR(F.col(f"r.s{k}"))) for k in range(SIGNATURE))
    possible = (
        (F.col("l.doc_id") < F.col("r.doc_id"))
        & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
        & ((100 + percent) * differing <= (100 - percent) * both)
    )
    pairs = left.alias("l").join(right.alias("r"), (F.col("l.token") == F.col("r.token")) & same & possible)
    return pairs.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), F.col("l.n").alias("n_a"), F.col("r.n").alias("n_b"), "l.weight")


def _star_pairs(hubs: DataFrame, shared: DataFrame, same: Column, percent: int) -> DataFrame:
    """Pairs ``(a, b, n_a, n_b)`` of a hub and a document whose first fragments share enough for a link."""
    counted = _meetings(hubs, shared, same, percent).groupBy("a", "b", "n_a", "n_b").agg(F.sum("weight").alias("shared"))
    return counted.where(_enough(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).drop("shared")


def _crossing_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, n_a, n_b)`` of documents in different components that may link; no link is missing.

    Each document's shingles are ordered again, now by how many documents have
    them here.  Of the shingles that a pair shares, the rarest has all others
    behind it in both documents.  So two documents meet only at shingles with
    enough behind them for a link, and common ones rarely bring any together.
    """
    reach = (F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("times"))
    open_tokens = placed.groupBy("token").agg(*reach).where("x < y").select("token", "times")
    onward = Window.partitionBy("doc_id").orderBy(F.desc("times"), F.desc("token")).rowsBetween(Window.unboundedPreceding, 0)
    apart = placed.join(open_tokens, "token").withColumn("onward", F.sum("weight").over(onward)).drop("times")
    behind = _enough(F.least("l.onward", "r.onward"), F.col("l.n"), F.col("r.n"), percent)
    return _meetings(apart, apart, (F.col("l.component") != F.col("r.component")) & behind, percent).drop("weight").distinct()


def _merged(tokens: DataFrame) -> DataFrame:
    """``(token, weight)``: one of the tokens that exactly the same documents have, and how many these are.

    Tokens of a single document are left out.  Two 64-bit digests stand for a set of documents.
    """
    digests = {f"docs_{k}": F.bit_xor(F.xxhash64("doc_id", F.lit(k))) for k in range(2)}
    holders = tokens.groupBy("token").agg(F.count("*").alias("times"), *(d.alias(name) for name, d in digests.items()))
    return holders.where("times > 1").groupBy("times", *digests).agg(F.min("token").alias("token"), F.count("*").alias("weight")).select("token", "weight")


def _links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs that are similar enough, by the overlaps of their fragments."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for i, text in zip(b["doc_id"], b["text"], strict=True):
                tokens = shingles(text, width)
                cuts = np.searchsorted(tokens, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61))
                rows += [(i, k, s.view(np.int64)) for k, s in enumerate(np.split(tokens, cuts)) if len(s)]
            yield pd.DataFrame(rows, columns=["doc_id", "fragment", "tokens"])

    cut = docs.join(ids, "doc_id", "left_semi").mapInPandas(segments, "doc_id long, fragment int, tokens array<long>")
    cut = cut.dropDuplicates(["doc_id", "fragment"])
    left = cut.select(F.col("doc_id").alias("a"), "fragment", F.col("tokens").alias("x"))
    right = cut.select(F.col("doc_id").alias("b"), "fragment", F.col("tokens").alias("y"))
    overlap = F.sum(F.size(F.array_intersect("x", "y"))).alias("overlap")
    summed = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(overlap)
    return summed.where(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """Per document its ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents link when their sets of ``width``-word shingles overlap in
    ``percent`` of the union or more.  A text with fewer words is one shingle.
    A text without words, or null, has no shingle and links with nothing.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    entries = stored(_entries(docs, width, percent).withColumn("row", F.monotonically_increasing_id()), "entries")
    sets = entries.select("row", "doc_id", F.col("n").alias("n_shingles"), "set_a", "set_b")
    groups = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("times"))
    # Stored, so that Spark can split a group with very many copies when it is joined.
    copied = stored(groups.where("times > 1").drop("times"), "copied")
    members = sets.join(copied, ["set_a", "set_b"], "left")
    copies = members.where(F.col("row") != F.col("first.row")).select("row")
    kept = entries.where("n > 0").join(copies, "row", "left_anti")

    tokens = kept.select("doc_id", "n", F.explode("tokens").alias("token"))
    signed = kept.select("doc_id", *(F.col("signature")[k].alias(f"s{k}") for k in range(SIGNATURE))).dropDuplicates(["doc_id"])
    shared = stored(tokens.join(_merged(tokens), "token").join(signed, "doc_id"), "shared")

    row = F.struct("doc_id", "n", "weight", *(f"s{k}" for k in range(SIGNATURE)))
    size = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent)))
    hubs = shared.groupBy("token", size.alias("size")).agg(F.min(row).alias("hub")).select("token", "size", "hub.*")
    stars = _star_pairs(hubs, shared.withColumn("size", size), F.col("l.size") == F.col("r.size"), percent)
    near = stored(_links(stored(stars, "stars"), docs, width, percent), "star-links")
    joined = connected_components(near, "a", "b").select(F.col("node").alias("doc_id"), "component")

    placed = shared.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    far = _links(stored(_crossing_pairs(placed, percent), "crossing"), docs, width, percent)
    components = connected_components(near.unionByName(far), "a", "b").select(F.col("node").alias("class"), "component")

    members = members.withColumn("class", F.coalesce("first.doc_id", "doc_id"))
    return members.join(components, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")
    )
