"""Language of whole texts: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over a bounded sample of labelled texts.
The matrix of log probabilities (buckets x languages) has a fixed number of
rows and is broadcast.  Scoring gathers its rows for the n-grams of many texts
at once and sums them per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.sample import bounded_sample
from registry_lake.llm.texts import in_pieces, mix

BITS = 15
LONGEST = 3
TRAINING_TEXTS = 20_000
UNKNOWN = "und"
PIECE_CHARS = 1 << 18


def _ngrams(text: str) -> np.ndarray:
    """Buckets of all n-grams of 1 to LONGEST characters, in lower case, with ends marked by a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams, out = codes, []
    for n in range(1, LONGEST + 1):
        out.append((mix(grams + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int32))
        grams = grams[:-1] * np.uint64(0x100000001B3) + codes[n:]
    return np.concatenate(out)


def _pieces(text: str) -> Iterator[np.ndarray]:
    for at in range(0, len(text), PIECE_CHARS):
        yield _ngrams(text[at : at + PIECE_CHARS])


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, from ``text`` and ``lang`` of about ``texts`` rows at most.

    Rows without text or language teach nothing.  Without any row there is no
    language, and every prediction is unknown.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b["text"], b["lang"], strict=True):
                total = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for grams in _pieces(text):
                    total += np.bincount(grams, minlength=1 << BITS)
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    rows = labelled.where("text is not null and lang is not null").withColumn("key", F.xxhash64("text"))
    counted = bounded_sample(rows, "key", texts).select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    matrix = np.full((1 << BITS, len(languages)), 0.5)
    matrix[totals["bucket"], np.searchsorted(languages, totals["lang"]) if languages else []] += totals["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned.

    A null text and one without any letter are ``und`` with score 0, as is
    every text if no language was learned.  Columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            texts = texts.reset_index(drop=True)
            pred, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if languages and t and any(map(str.isalpha, t))]
            lengths = np.array([len(texts[i]) for i in known], np.int64)
            for run in in_pieces(lengths, PIECE_CHARS):
                grams, owner = [], []
                for k, i in enumerate(known[run]):
                    for g in _pieces(texts[i]):
                        grams.append(g)
                        owner.append(k)
                starts = np.cumsum([0, *map(len, grams[:-1])])
                sums = np.zeros((run.stop - run.start, len(languages)))
                np.add.at(sums, owner, np.add.reduceat(model.value[np.concatenate(grams)], starts, dtype=np.float64))
                best = sums.argmax(axis=1)
                pred[known[run]] = np.array(languages, object)[best]
                sure[known[run]] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": pred, "score": sure})

    found = F.pandas_udf(score, "lang_pred string, score double")(F.col("text").cast("string"))
    return docs.withColumn("_found", found).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
