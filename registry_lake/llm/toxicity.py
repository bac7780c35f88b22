"""Toxicity of whole texts by a classifier chain.

The categories are predicted one after the other.  Each is a linear model on
hashed words that also gets the probabilities of the categories before it.
For training, those come from models that did not see the row (out of fold),
so a later model does not trust an earlier one more than it deserves.

Labels may name categories of their own.  Where they only say whether a text
is toxic, the kinds of toxicity are learned: toxic texts are grouped by the
words that set them apart from other texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.linear import Scorer, fit, hashed
from registry_lake.llm.sample import bounded_sample

TRAINING_TEXTS = 12_000
FOLDS = 3
# Kinds of toxicity to learn where the labels name none.
KINDS = 2


@dataclass
class Chain:
    """The names of the predicted categories, ``score`` (toxic at all) last, and a model for each."""

    names: list[str]
    scorers: list[Scorer]


def _labelled_texts(docs: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """The texts of a bounded sample of labels; the labels are sampled first, so that no other text is moved."""
    half = texts // 2
    known = labels.where("doc_id is not null and toxic is not null")
    picked = [bounded_sample(known.where(is_toxic), "doc_id", half).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for is_toxic in ("toxic = 1", "toxic = 0")]
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")


def kinds_of(texts: Sequence[np.ndarray], telling: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """A kind from 0 on for each text, by the ``telling`` features that it holds; texts without any are of kind 0."""
    x = np.array([np.isin(telling, t) for t in texts], float).reshape(len(texts), len(telling))
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    if not x.any():
        return np.zeros(len(texts), int)
    centres = x[[x.sum(axis=1).argmax()]]
    while len(centres) < kinds:  # start from texts that have least in common
        centres = np.vstack([centres, x[np.where(x.any(axis=1), (x @ centres.T).max(axis=1), np.inf).argmin()]])
    for _ in range(20):
        kind = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[kind == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (x @ centres.T).argmax(axis=1)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = (), texts: int = TRAINING_TEXTS) -> Chain:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` and ``categories``, each 0 or 1).

    At most ``texts`` labels are used, half of them of toxic texts, which are
    rare.  Null labels teach nothing; a null category counts as 0.  Without
    ``categories`` there are KINDS learned ones, ``kind_1`` and so on.
    """
    marks = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"category_{k}") for k, c in enumerate(categories)]
    rows = _labelled_texts(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), *marks), texts)
    targets = ["toxic", *(f"category_{k}" for k in range(len(categories)))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["key", *targets]].assign(features=[hashed(t).tobytes() for t in b["text"]])

    schema = "key long, " + ", ".join(f"{t} int" for t in targets) + ", features binary"
    known = rows.withColumn("key", F.xxhash64("text")).mapInPandas(read, schema).toPandas().sort_values(["key", *targets])
    found = [np.frombuffer(x, np.int32) for x in known["features"]]
    toxic, fold = known["toxic"].to_numpy(float), known["key"].to_numpy(np.int64) % FOLDS  # copies share a fold
    if categories:
        names, earlier = list(categories), [known[t].to_numpy(float) for t in targets[1:]]
    else:
        names, earlier, own = [f"kind_{k + 1}" for k in range(KINDS)], np.zeros((KINDS, len(known))), np.flatnonzero(toxic)
        overall = fit(found, toxic)
        telling = overall.features[overall.weights[: len(overall.features)] > 0]
        earlier[kinds_of([found[i] for i in own], telling), own] = 1
    scorers, more = [], np.empty((len(found), 0))
    for target in earlier:
        scorers.append(fit(found, target, more))
        held_out = np.zeros(len(found))
        for k in range(FOLDS):
            own, rest = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            held_out[own] = fit([found[i] for i in rest], target[rest], more[rest]).score([found[i] for i in own], more[own])
        more = np.column_stack([more, held_out])
    return Chain([*names, "score"], [*scorers, fit(found, toxic, more)])


def toxicity_of(text: Column, chain: Chain, threshold: float = 0.5) -> Column:
    """A struct with a probability per category of the chain, that of being toxic as ``score``, and ``rejected``.

    A null or empty text is not rejected, whatever the share of toxic texts was.
    """
    names = [f"p{k}" for k in range(len(chain.names))]

    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            found = [hashed(t) for t in texts]
            more = np.empty((len(found), 0))
            for scorer in chain.scorers:
                more = np.column_stack([more, scorer.score(found, more)])
            more[[not len(x) for x in found]] = 0
            yield pd.DataFrame(more, columns=names).assign(rejected=more[:, -1] >= threshold)

    schema = ", ".join(f"{n} double" for n in names) + ", rejected boolean"
    named = ", ".join(f"`{n.replace('`', '``')}`: double" for n in chain.names)
    return F.pandas_udf(run, schema)(text.cast("string")).cast(f"struct<{named}, rejected: boolean>")


def score(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``docs`` with the struct of ``toxicity_of`` as ``toxicity``; an existing column of that name is replaced."""
    return docs.withColumn("toxicity", toxicity_of(F.col("text"), chain, threshold))
