"""A fixed-size sketch of how often hashes occur in a corpus, counted over all texts."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BITS = 22
# Counts travel in this many slices, which are summed in parallel.
SLICES = 64


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the smallest type that holds them, compressed."""
    return zlib.compress(counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1)


def _unpacked(packed: bytes, cells: int) -> np.ndarray:
    raw = zlib.decompress(packed)
    return np.frombuffer(raw, f"u{len(raw) // cells}")


def cell_levels(docs: DataFrame, hashes: Callable[[str | None], np.ndarray], bits: int = CELL_BITS) -> np.ndarray:
    """A small number for each of the ``2 ** bits`` cells of hashes: 0, or more the more often they occur.

    Levels above 0 mark cells that hold clearly more than their even share of
    all hashes; two levels are a doubling.  The sketch has the same size for
    any corpus, so it can be broadcast.
    """
    cells = 1 << bits
    width = cells // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.uint32)
        for b in batches:
            for text in b["text"]:
                np.add.at(total, (hashes(text) >> np.uint64(64 - bits)).astype(np.int64), 1)
        if total.any():
            part = TaskContext.get().partitionId()
            yield pd.DataFrame([(k, part, _packed(s)) for k, s in enumerate(np.split(total, SLICES))], columns=["slice", "part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = np.zeros(width, np.int64), None
        for b in batches:
            first = first or (b["slice"][0].as_py(), b["part"][0].as_py())
            for counts in b["counts"]:
                total += _unpacked(counts.as_buffer(), width).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([first[0]], pa.int32()), "part": pa.array([first[1]], pa.int32()), "counts": pa.array([_packed(total)], pa.binary())})

    schema = "slice int, part int, counts binary"
    counted = docs.select("text").mapInPandas(count, schema)
    some = counted.groupBy("slice", F.pmod("part", F.lit(256))).applyInArrow(add, schema)
    rows = some.groupBy("slice").applyInArrow(add, schema).collect()  # SLICES rows at most
    mean = sum(int(_unpacked(r["counts"], width).sum()) for r in rows) / cells
    levels = np.zeros((SLICES, width), np.uint8)
    for r in rows:
        more = _unpacked(r["counts"], width) - mean
        clear = more > 8 + 4 * np.sqrt(mean)
        levels[r["slice"]] = np.where(clear, np.ceil(2 * np.log2(np.maximum(more, 1))), 0)
    return levels.ravel()
