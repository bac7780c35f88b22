"""Encode whole texts with a byte-level BPE vocabulary, and decode them, by tables of words and pieces.

Texts are split into words in Spark.  The most frequent distinct words of the
corpus are encoded once each; their table has a fixed number of rows and is
broadcast, and every text joins its ids by position.  Words outside the table
are encoded when they occur and kept for a while, so the result never depends on the bound.
Decoding looks ids up in the pieces of bytes, of which a vocabulary has a fixed
number, by SQL functions.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registry_lake.llm.texts import in_pieces

# How byte-level vocabularies split texts into words before any merge.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for the standard library's expressions, which take half the time but class some characters otherwise.
PLAIN_WORD = r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
TABLE_WORDS = 150_000
# So many words are kept beside a table before they are forgotten.
OTHER_WORDS = 50_000
# Results leave a task in pieces of about this many characters.
PIECE = 1 << 22


def vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class _Words(dict):
    """Packed ids by word; a word that is not in the table is encoded when it first occurs."""

    def __init__(self, table: dict[str, bytes], tokenizer: Tokenizer):
        super().__init__(table)
        self._encode = tokenizer.encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = _packed(self._encode(word, add_special_tokens=False).ids)
        return ids


@lru_cache(1)
def _tokenizer(model: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _special(model: str) -> str:
    """A pattern of the special tokens; in a text they are words of their own, and nothing merges across them."""
    tokens = sorted((t["content"] for t in json.loads(model)["added_tokens"]), key=len, reverse=True)
    return "|".join(map(re.escape, tokens)) or r"(?!)"


class _Splitter:
    """Splits texts into words and special tokens."""

    def __init__(self, special: str):
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
        unlike: set[str] = set()
        for exact, plain in ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s")):
            unlike |= set(regex.findall(exact, every)) ^ set(re.findall(plain, every))
        self._special = re.compile(special)
        self._exact, self._plain = regex.compile(WORD), re.compile(PLAIN_WORD)
        self._unlike = re.compile(f"[{re.escape(''.join(sorted(unlike)))}\U00010000-\U0010ffff]")

    def __call__(self, text: str) -> list[str]:
        word = self._exact if self._unlike.search(text) else self._plain
        if not self._special.search(text):
            return word.findall(text)
        out, end = [], 0
        for m in self._special.finditer(text):
            out += [*word.findall(text[end : m.start()]), m.group()]
            end = m.end()
        return out + word.findall(text[end:])


@lru_cache(1)
def _splitter(special: str) -> _Splitter:
    return _Splitter(special)


def word_table(docs: DataFrame, model: str, words: int = TABLE_WORDS) -> dict[str, bytes]:
    """The packed ids of the ``words`` most frequent distinct words of all texts."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(model)
        for b in batches:
            yield b.assign(ids=[_packed(tokenizer.encode(w, add_special_tokens=False).ids) for w in b["word"]])

    # Spark's expressions class a few characters otherwise; such words only miss the table and are encoded where they occur.
    found = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    # A word seen once saves nothing, and one of great length would break the bound of the table.
    often = found.where(F.length("word") <= 64).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    top = often.orderBy(F.desc("n"), "word").limit(words).select("word").repartition(8)
    return {r["word"]: bytes(r["ids"]) for r in top.mapInPandas(encode, "word string, ids binary").collect()}


def encoded(docs: DataFrame, model: str, words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``; a null or empty text has none.

    The ids equal those of the vocabulary's own library without added special
    tokens, truncation or padding.  An existing column ``ids`` is replaced.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    shared, special = docs.sparkSession.sparkContext.broadcast((model, word_table(docs, model, words))), _special(model)

    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, table = shared.value
        split, tokenizer = _splitter(special), _tokenizer(model)
        known, held = _Words(table, tokenizer), len(table)
        for texts in columns:
            texts = texts.fillna("")
            for piece in in_pieces(texts.str.len(), PIECE):
                out = []
                for text in texts.iloc[piece]:
                    out.append(np.frombuffer(b"".join(map(known.__getitem__, split(text))), np.int32))
                    if len(known) > held + OTHER_WORDS:
                        known = _Words(table, tokenizer)
                yield pd.Series(out)

    return docs.withColumn("ids", F.pandas_udf(run, "array<int>")("text"))


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``ids``, special tokens included; null ids give an empty text.

    Bytes that are not UTF-8 become replacement characters.
    """
    described = json.loads(model)
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from code 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): chr(b) for b in plain} | {chr(256 + k): chr(b) for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    pieces = {i: "".join(byte_of[c] for c in piece) for piece, i in described["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode().decode("latin-1") for t in described["added_tokens"]}
    # One constant array, by id; each character stands for a byte.
    table = F.from_json(F.lit(json.dumps([pieces.get(i, "") for i in range(max(pieces, default=-1) + 1)])), "array<string>")
    data = F.encode(F.array_join(F.transform("ids", lambda i: F.get(table, i)), ""), "ISO-8859-1")
    return rows.withColumn("decoded", F.coalesce(F.make_valid_utf8(data.cast("string")), F.lit("")))
