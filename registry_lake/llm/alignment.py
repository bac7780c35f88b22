"""Align the tokens of two vocabularies over the same texts, and count which ids stand for each other.

Both vocabularies cut a text into pieces of bytes.  Where a piece of each ends
at the same byte, the two are linked; such ends also cut the text into the
smallest groups of tokens that cover the same bytes.

Each task works on Arrow columns: lists of ids are flattened with the index of
their document, byte ends are cumulative sums within a document, and a hash
join on document and end finds the links.  Links are counted in each task and
the partial counts are merged by Spark.  Of two pieces that end together, the
shorter is the end of the longer, so there are no more pairs of ids than bytes
in both vocabularies: the table of counts has a bound however large the corpus
is, and every task gets a copy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.bpe import WORD
from registry_lake.llm.store import stored
from registry_lake.llm.texts import in_pieces

# Texts are aligned in pieces of about this many characters, and links counted in pieces of this many.
PIECE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """``encode`` gives the ids of each text; ``pieces`` has the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: pa.BinaryArray


def byte_level(model: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary from its tokenizer file; strings of special tokens are ordinary text."""
    described = json.loads(model)
    # Printable Latin-1 bytes stand for themselves, the others are written from code 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in described["model"]["vocab"].items() if all(c in byte_of for c in piece)}
    special = {t["content"].encode(): t["id"] for t in described["added_tokens"]}
    ranks = {piece: i for piece, i in ranks.items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
    names = {i: piece for piece, i in (ranks | special).items()}
    pieces = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces)


def sentence_pieces(model: bytes) -> Vocabulary:
    """A vocabulary of word pieces with byte fallback, from its model file; it puts a space before a text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
    return Vocabulary(lambda texts: processor.encode(texts, num_threads=1), pa.array(pieces, pa.binary()))


def vocabulary_files(folder: str | None = None, names: tuple[str, str] = ("byte_bpe_50k.json", "piece_bpe_32k.model")) -> tuple[bytes, bytes]:
    """The contents of a byte-level and a word-piece vocabulary in ``folder``, by default TOKENIZER_DIR."""
    files = []
    for name in names:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    return files[0], files[1]


@lru_cache(1)
def _vocabularies(files: tuple[bytes, bytes]) -> tuple[Vocabulary, Vocabulary]:
    return byte_level(files[0]), sentence_pieces(files[1])


def _lists(values: pa.Array, lengths: pa.Array) -> pa.ListArray:
    """Cut ``values`` into consecutive lists."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _spelled(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join(_lists(pieces.take(pc.list_flatten(ids)), pc.list_value_length(ids)), b"")


def _tokens(ids: pa.ListArray, pieces: pa.BinaryArray, name: str) -> pa.Table:
    """One row per token: its document, the byte where it ends there, its id and its place among all tokens."""
    flat, doc, counts = pc.list_flatten(ids), pc.list_parent_indices(ids), np.asarray(pc.list_value_length(ids))
    total = pc.cumulative_sum(pc.cast(pc.binary_length(pieces), pa.int64()).take(flat))
    before = np.concatenate([[0], total])[np.cumsum(counts) - counts]
    end = pc.subtract(total, pa.array(before, pa.int64()).take(doc))
    return pa.table({"doc": pc.cast(doc, pa.int64()), "end": end, name: flat, f"{name}_at": pa.array(np.arange(len(flat)))})


def _groups(ids: pa.ListArray, last: pa.ChunkedArray) -> pa.Array:
    """The ids of each group, joined by commas; ``last`` has the place of every group's last token."""
    return pc.binary_join(_lists(pc.cast(pc.list_flatten(ids), pa.string()), np.diff(np.asarray(last), prepend=-1)), ",")


def _aligned(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> pa.Table:
    """Numbers of tokens, groups and linked ids of texts that are neither null nor empty."""
    plain, kind = texts.to_pylist(), pa.list_(pa.int32())
    ids = {"a": pa.array(a.encode(plain), kind), "b": pa.array(b.encode(plain), kind)}
    spaced = pc.cast(pc.binary_join_element_wise("", texts, " "), pa.binary())
    same = pc.and_(pc.equal(_spelled(ids["a"], a.pieces), spaced), pc.equal(_spelled(ids["b"], b.pieces), spaced))
    blank = pa.scalar([], kind)
    ids = {name: pc.if_else(same, x, blank) for name, x in ids.items()}
    links = _tokens(ids["a"], a.pieces, "a").join(_tokens(ids["b"], b.pieces, "b"), ["doc", "end"], join_type="inner", use_threads=False)
    links = links.sort_by("a_at").combine_chunks()
    per_doc = np.bincount(np.asarray(links["doc"]), minlength=len(texts))
    groups = pc.binary_join_element_wise(_groups(ids["a"], links["a_at"]), _groups(ids["b"], links["b_at"]), "|")
    columns = {f"n_{name}": pc.cast(pc.list_value_length(x), pa.int64()) for name, x in ids.items()}
    columns["groups"] = pc.binary_join(_lists(groups, per_doc), ";")
    for name in ids:
        columns[name] = _lists(links[name].combine_chunks(), per_doc)
    return pa.table(columns)


def aligned(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """The token groups of every text, and the ids linked in it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``groups`` such as
    ``12,7|9;4|5,6`` (ids of both vocabularies by group) and the linked ids
    ``a`` and ``b``, position by position.  A text that is null or empty, or
    that one of the vocabularies does not keep byte by byte, has no tokens.
    Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    schema = pa.schema(
        {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(shared.value)
        for batch in batches:
            lengths = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0))
            for piece in in_pieces(lengths, PIECE):
                part = batch.slice(piece.start, piece.stop - piece.start)
                found = _aligned(pc.fill_null(part["text"], ""), a, b)
                table = found.add_column(0, "doc_id", part["doc_id"]).cast(schema)
                yield from table.combine_chunks().to_batches()
            pa.default_memory_pool().release_unused()

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, a array<int>, b array<int>")


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for piece in in_pieces(np.asarray(pc.list_value_length(batch["a"])), PIECE):
        yield batch.slice(piece.start, piece.stop - piece.start)


def link_counts(links: DataFrame) -> DataFrame:
    """``(a, b, n)``: how many links of all documents hold a pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        for batch in batches:
            for part in _cut(batch):
                pairs = pa.table({"a": pc.list_flatten(part["a"]), "b": pc.list_flatten(part["b"])})
                found = pairs.append_column("n", pa.array(np.ones(len(pairs), np.int64)))
                merged = pa.concat_tables([held, found]).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
                held = merged.rename_columns({"n_sum": "n"}).select(["a", "b", "n"])
        yield from held.combine_chunks().to_batches()

    return links.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def with_counts(links: DataFrame) -> DataFrame:
    """``links`` with ``n_best``, the links whose pair is the most frequent of its ``b`` (ties included), and ``count_sum``, the counts of all links.

    ``links`` has ``doc_id``, ``a`` and ``b`` as ``aligned`` gives them, read
    from a table, as it is scanned twice.  The columns ``a`` and ``b`` go.
    """
    counts = link_counts(links).toArrow()  # no more rows than bytes in both vocabularies
    best = counts.group_by("b").aggregate([("n", "max")])
    counts = counts.join(best, "b", use_threads=False)
    counts = counts.append_column("best", pc.cast(pc.equal(counts["n"], counts["n_max"]), pa.int64())).select(["a", "b", "n", "best"])
    shared = links.sparkSession.sparkContext.broadcast(counts.combine_chunks())
    kept = [f.name for f in links.schema if f.name not in ("a", "b", "n_best", "count_sum")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut(batch):
                pairs = pa.table({"doc": pc.cast(pc.list_parent_indices(part["a"]), pa.int64()), "a": pc.list_flatten(part["a"]), "b": pc.list_flatten(part["b"])})
                known = pairs.join(shared.value, ["a", "b"], use_threads=False)
                doc = np.asarray(known["doc"])
                sums = {new: np.zeros(len(part), np.int64) for new in ("best", "n")}
                for new, out in sums.items():
                    np.add.at(out, doc, np.asarray(known[new]))
                columns = [part[name] for name in kept] + [pa.array(x) for x in sums.values()]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in links.schema if f.name in kept)
    return links.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def alignment_statistics(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Per document its numbers of tokens, groups and links, how usual the links are, and a digest of its groups (empty without tokens)."""
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = aligned(docs, files).select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "a", "b")
    links = stored(found.withColumns({"n_groups": F.size("a").cast("long"), "n_links": F.size("a").cast("long")}), "alignment")
    return with_counts(links).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
