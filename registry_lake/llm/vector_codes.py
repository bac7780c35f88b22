"""Compress vectors to short codes: one codebook entry per part (product quantisation), learned by Lloyd's rounds.

A vector is cut into equal parts, and every part position has its own codebook.
The members of an entry, packed as numbers, live with its owner: the row for
(position, entry, salt).  Owners sum the members they hold, the sums give the
next codebook, and each member is compared with it where it lies.  Only parts
whose entry changes move, in the next shuffle; the others are never shuffled
again.  The salt splits entries that hold very many parts, so an owner has
about OWNER_PARTS at most, however uneven the vectors are.

All numbers are integers, so that the result never depends on the order of
rows: a component x counts as floor(256 * x), within 2**28 either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.store import stored
from registry_lake.llm.texts import mix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
OWNER_PARTS = 1 << 16
SCALE, LIMIT = 256, 1 << 28
# Within these bounds all sums of a distance are exact as floating-point numbers, which are multiplied much faster.
_EXACT, _EXACT_WIDTH = 1 << 20, 1 << 11

MEMBERS = "position int, entry int, salt int, moved boolean, ids binary, tags binary, parts binary, sums array<long>, n long"


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & finite)


def _whole(vectors: pd.Series, width: int) -> np.ndarray:
    """The integer components by row, position and place; short vectors end in zeros."""
    out = np.zeros((len(vectors), PARTS * width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = np.clip(np.floor(np.asarray(v, np.float64) * SCALE), -LIMIT, LIMIT)
    return out.reshape(len(out), PARTS, width)


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and the squared distance to it."""
    best, least = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    small = parts.shape[1] <= _EXACT_WIDTH and max(np.abs(parts).max(initial=0), np.abs(book).max()) <= _EXACT
    kind = np.float64 if small else np.int64
    book = book.astype(kind)
    for start in range(0, len(parts), 1 << 14):
        x = parts[start : start + (1 << 14)].astype(kind)
        if small:
            distance = (x * x).sum(1)[:, None] - 2 * x @ book.T + (book * book).sum(1)
        else:
            distance = np.stack([((x - entry) ** 2).sum(1) for entry in book], 1)
        at = distance.argmin(1)
        best[start : start + len(x)], least[start : start + len(x)] = at, distance[np.arange(len(x)), at]
    return best, least


def _packed(parts: np.ndarray) -> bytes:
    """Components in two bytes each where they fit, else in eight."""
    fits = np.abs(parts).max(initial=0) < 1 << 15
    return parts.astype(np.int16 if fits else np.int64).tobytes()


def _unpacked(r, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(r.ids, np.int64)
    parts = np.frombuffer(r.parts, np.int16 if len(r.parts) == 2 * len(ids) * width else np.int64)
    return ids, np.frombuffer(r.tags, np.int32), parts.reshape(len(ids), width).astype(np.int64)


def _rows(position: int, entry: np.ndarray, salt: np.ndarray, old: int | None, ids: np.ndarray, tags: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
    """Members packed into one row per owner."""
    order = np.lexsort((salt, entry))
    owner = np.stack([entry[order], salt[order]])
    starts = np.flatnonzero(np.concatenate([[True], (owner[:, 1:] != owner[:, :-1]).any(0)])) if len(order) else []
    for at in np.split(order, starts[1:]) if len(order) else []:
        e = int(entry[at[0]])
        yield position, e, int(salt[at[0]]), e != old, ids[at].tobytes(), tags[at].tobytes(), _packed(parts[at]), parts[at].sum(0), len(at)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["position", "entry", "salt", "moved", "ids", "tags", "parts", "sums", "n"])


def _settled(members: DataFrame, width: int) -> DataFrame:
    """Send members to their owners, which keep what they get in one row."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, tags, parts = map(np.concatenate, zip(*(_unpacked(r, width) for r in rows.itertuples()), strict=True))
        return _frame([(*key, False, ids.tobytes(), tags.tobytes(), _packed(parts), parts.sum(0), len(ids))])

    return members.groupBy("position", "entry", "salt").applyInPandas(settle, MEMBERS)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry becomes the floored mean of its members; those without any stay."""
    sums = members.select("position", "entry", "n", F.posexplode("sums").alias("place", "value"))
    books = books.copy()
    for r in sums.groupBy("position", "entry", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect():  # one row per number in the codebooks
        books[r["position"], r["entry"], r["place"]] = r["value"] // r["n"]
    return books


def _reassigned(members: DataFrame, books: np.ndarray, width: int) -> DataFrame:
    """Members with a changed codebook: what stays with its owner keeps its row, the rest moves to others."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                ids, tags, parts = _unpacked(r, width)
                entry = _nearest(parts, books[r.position])[0]
                yield _frame(list(_rows(r.position, entry, np.full(len(ids), r.salt), r.entry, ids, tags, parts)))

    return members.mapInPandas(compare, MEMBERS)


def _codes(members: DataFrame, books: np.ndarray, width: int, buckets: int) -> DataFrame:
    """The nearest entry of every part, gathered by vector."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                ids, tags, parts = _unpacked(r, width)
                entry, distance = _nearest(parts, books[r.position])
                bucket = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    yield pd.DataFrame(
                        [(bucket[at[0]], r.position, ids[at].tobytes(), tags[at].tobytes(), entry[at].astype(np.uint8).tobytes(), distance[at].tobytes())],
                        columns=["bucket", "position", "ids", "tags", "entries", "errors"],
                    )

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, tags, errors = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("ids", np.int64), ("tags", np.int32), ("errors", np.int64)))
        position = np.repeat(rows["position"].to_numpy(), rows["entries"].str.len())
        # Every position lists the same vectors, so equal places belong together once all are sorted alike.
        order = np.lexsort((tags, ids, position)).reshape(PARTS, -1)
        codes = np.frombuffer(b"".join(rows["entries"]), np.uint8)[order].T
        return pd.DataFrame({"vec_id": ids[order[0]], "code": [c.tobytes().hex() for c in codes], "error": errors[order].sum(0)})

    pieces = members.mapInPandas(look, "bucket long, position int, ids binary, tags binary, entries binary, errors binary")
    return pieces.groupBy("bucket").applyInPandas(gather, "vec_id long, code string, error long")


def compressed(vectors: DataFrame, column: str = "embedding", entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, code, error)`` of every usable vector, and the codebooks (by part, entry and place) that decode them.

    ``vectors`` has ``vec_id`` and the vectors in ``column``; other columns are
    ignored.  A code has two hexadecimal digits per part, the index of its
    entry; ``error`` is the squared distance to what the code stands for.  The
    codebooks start with the parts of the vectors with the smallest ids, and
    there are fewer entries if there are fewer vectors (256 at most).  Rows
    without an id, or with a vector that is null or holds null or non-finite
    components, are left out.  Vectors shorter than others end in zeros.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector")), "vector")
    n, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "vec_id long, code string, error long"), np.zeros((PARTS, 0, 0), np.int64)
    width = max(1, -(-longest // PARTS))
    first = rows.orderBy("vec_id", "vector").limit(entries).toPandas()
    books = _whole(first["vector"], width).transpose(1, 0, 2)
    salts = -(-n // OWNER_PARTS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            whole, ids = _whole(b["vector"], width), b["vec_id"].to_numpy(np.int64)
            tags = (mix((whole.reshape(len(b), -1) * np.arange(1, 2 * PARTS * width, 2)).sum(1).view(np.uint64)) >> np.uint64(33)).astype(np.int32)
            salt = (mix(ids.view(np.uint64) ^ tags.astype(np.uint64)) % np.uint64(salts)).astype(np.int64)
            for position, book in enumerate(books):
                parts = whole[:, position]
                yield _frame(list(_rows(position, _nearest(parts, book)[0], salt, None, ids, tags, parts)))

    members = stored(_settled(rows.mapInPandas(deal, MEMBERS), width), "members")
    for k in range(rounds):
        changed = _updated(members, books)
        if k + 1 < rounds:
            placed = _reassigned(members, changed, width).persist(StorageLevel.MEMORY_AND_DISK)
            members = stored(placed.where("not moved").unionByName(_settled(placed.where("moved"), width)), "members")
            placed.unpersist()
        books = changed
    return _codes(members, books, width, salts), books
