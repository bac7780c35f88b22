"""Text quality from overlapping heuristic labellers, without labels.

Each labeller votes good, bad or nothing on a text.  Votes are counted per
combination over all texts, and expectation-maximisation estimates from these
counts how far to trust each labeller.  The posterior probabilities of the
combinations then train a linear scorer on hashed words and shapes, which also
judges texts on which the labellers are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.linear import Scorer, fit, hashed
from registry_lake.llm.sample import bounded_sample
from registry_lake.llm.texts import distinct, word_hashes

TRAINING_TEXTS = 12_000
# Labellers are strict: each calls at most this share of good texts bad.
FALSE_ALARMS = 0.002
GOOD, BAD, SILENT = "+", "-", "."


def _vote(good: Column, bad: Column) -> Column:
    return F.when(good, GOOD).when(bad, BAD).otherwise(SILENT)


def votes(text: Column) -> Column:
    """One character per labeller: symbols, shouting, repetition, sentences, length and layout."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n = F.size(words)

    def share(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")) / (F.char_length(text) + 1)

    symbols, capitals, stops = share(r"[^#*$%&|<>!]+"), share(r"[^A-Z]+"), F.char_length(F.regexp_replace(text, r"[^.?]+", "")) / (n + 1)
    varied = F.size(F.array_distinct(words)) / F.pow(n + 1, F.lit(0.9))
    return F.concat(
        _vote(symbols < 0.005, symbols > 0.04),
        _vote(capitals < 0.08, capitals > 0.3),
        _vote(varied > 0.6, varied < 0.4),
        _vote(stops.between(0.02, 0.5), stops < 0.01),
        _vote(n >= 100, F.lit(False)),
    )


def posteriors(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability of good quality for every combination of votes, given how often each occurs.

    Labellers err independently, given the quality; each has its own rates of
    every vote for good and for bad texts.  At the start one bad vote outweighs
    all good ones, as a text is rarely bad in several ways.
    """
    if not counts:
        return {}
    kinds = [GOOD, BAD, SILENT]
    cast = np.array([[[v == k for k in kinds] for v in combination] for combination in counts], float)
    weight = np.array(list(counts.values()), float)
    lead = cast[:, :, 0].sum(axis=1) - cast.shape[1] * cast[:, :, 1].sum(axis=1)
    good = 1 / (1 + np.exp(-2.0 * lead))
    for _ in range(rounds):
        log = []
        for part in (good * weight, (1 - good) * weight):
            rates = (np.einsum("c,cjk->jk", part, cast) + 0.1) / (part.sum() + 0.3)
            if not log:
                rates[:, 1] = np.minimum(rates[:, 1], FALSE_ALARMS)
            log.append(np.log(part.sum() + 1) + np.einsum("cjk,jk->c", cast, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -30, 30)))
    return dict(zip(counts, good.tolist(), strict=True))


def _features(text: str | None) -> np.ndarray:
    """Hashed words and marks, and two small numbers for how varied and how long the text is."""
    words = word_hashes(text)
    varied = int(10 * len(distinct(words)) / (len(words) + 1) ** 0.9)
    return distinct(np.concatenate([hashed(text), np.array([varied, 100 + len(words).bit_length()], np.int32)]))


def train(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Scorer:
    """Fit the scorer; votes count over all ``docs``, the linear model sees about ``texts`` of them at most."""
    voted = docs.select(F.col("text").cast("string"), votes(F.col("text")).alias("votes"))
    known = posteriors({r["votes"]: r["count"] for r in voted.groupBy("votes").count().orderBy("votes").collect()})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"features": [_features(t).tobytes() for t in b["text"]], "votes": b["votes"], "key": b["key"]})

    rows = bounded_sample(voted.where("text is not null").withColumn("key", F.xxhash64("text")), "key", texts)
    sample = rows.mapInPandas(read, "features binary, votes string, key long").toPandas().sort_values("key")
    return fit([np.frombuffer(x, np.int32) for x in sample["features"]], sample["votes"].map(known).to_numpy(float))


def score(docs: DataFrame, scorer: Scorer, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``good``; a text that is null or has no words has quality 0."""

    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            found = scorer.score([_features(t) for t in texts])
            yield pd.Series(np.where([bool(t and t.strip()) for t in texts], found, 0.0))

    quality = F.pandas_udf(run, "double")(F.col("text").cast("string"))
    return docs.withColumn("quality", quality).withColumn("good", F.col("quality") >= threshold)
