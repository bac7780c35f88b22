"""Write web pages to WARC archives and read them back.

The same pages always give the same archives.  Records are cut into shards by
ranges of ``page_id``, sorted, and written one gzip member each; a shard rolls
to a new file once its compressed size passes a limit.  Dates, record ids and
digests follow from the page.  A file is written under a temporary name and
then moved, so a task that is lost or runs twice leaves no half file and no
second one.  The manifest, written last, lists the files that count.

Paths go to any store that pyarrow can open (local and HDFS paths, S3 as
``s3://`` or ``s3a://``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.store import stored

FILE_BYTES = 64 << 20
SHARD_BYTES = 64 << 20
RANGES = 4096
REVISIT_BYTES = 1000
DATE = "2000-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    path = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _member(page_id: int, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit has headers and no payload."""
    block = HTTP + payload
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~-._") if url else f"urn:page:{page_id}",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Length": len(block),
        "Page-ID": page_id,
        "Payload-Length": length,
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _payloads(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    return rows.withColumns({"length": F.length("payload").cast("long"), "digest": F.sha1("payload")})


def _revisits(known: DataFrame) -> DataFrame:
    """``page_id``, ``length``, ``digest`` and ``refers_to`` of pages whose long payload another page keeps.

    Only ids and digests are compared.  The keepers are a table of their own,
    so that Spark can split the join where very many pages are copies.
    """
    long = known.where(F.col("length") >= REVISIT_BYTES)
    keepers = long.groupBy("digest", "length").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return long.join(stored(keepers, "kept-payloads"), ["digest", "length"]).where("page_id != refers_to").select("page_id", "length", "digest", "refers_to")


def _shard(known: DataFrame) -> Column:
    """The shard of a ``page_id``: consecutive ranges of about SHARD_BYTES each, the same in every run.

    The ids are cut into RANGES equal ranges.  Light neighbours share a shard
    and a heavy range is divided evenly, so the lists here have a fixed length.
    """
    low, high = known.agg(F.min("page_id"), F.max("page_id")).first()
    low = low or 0
    width = ((high or 0) - low) // RANGES + 1
    at = F.floor((F.col("page_id") - low) / width).cast("int")
    sizes = {r["at"]: r["bytes"] for r in known.groupBy(at.alias("at")).agg(F.sum(F.col("length") + 500).alias("bytes")).collect()}
    first, parts, shard, total = [], [], 0, 0
    for k in range(RANGES):
        size = sizes.get(k, 0)
        if total and total + size > SHARD_BYTES:
            shard, total = shard + 1, 0
        first.append(shard)
        parts.append(min(width, max(1, -(-size // SHARD_BYTES))))
        shard, total = shard + parts[-1] - 1, total + size
    within = F.floor(F.pmod(F.col("page_id") - low, F.lit(width)) / F.lit(width) * F.get(F.lit(parts), at))
    return F.get(F.lit(first), at) + within


def write_warc(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page below ``path``, a new folder.

    A null page is an empty payload; rows without ``page_id`` are left out.
    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest id is a response and the others are revisits that refer to it.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _open(path)
        store.create_dir(folder, recursive=True)
        shard, part, out, done, kept_by = None, 0, None, [], (None, None, None)

        def close() -> None:
            out.close()
            store.move(temporary, f"{folder}/{name}")
            done.append((name, records, size))

        for b in batches:
            for r in b.itertuples(index=False):
                if r.payload is None:  # says which page keeps the payload of the next one
                    kept_by = (r.page_id, r.digest, int(r.refers_to))
                    continue
                if out and (r.shard != shard or size >= file_bytes):
                    close()
                    out = None
                if not out:
                    part = part + 1 if r.shard == shard else 0
                    shard, records, size = r.shard, 0, 0
                    name = f"pages-{shard:06d}-{part:04d}.warc.gz"
                    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                keeper = kept_by[2] if kept_by[:2] == (r.page_id, r.digest) else None
                member = _member(r.page_id, r.url, r.payload if keeper is None else b"", r.length, r.digest, keeper)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            close()
        yield pd.DataFrame(done, columns=["file", "records", "bytes"])

    rows = _payloads(pages)
    known = stored(rows.select("page_id", "length", "digest"), "payloads")
    # Each payload is moved once, to its shard, where the row that names its keeper comes just before it.
    both = rows.unionByName(_revisits(known), allowMissingColumns=True).withColumn("shard", _shard(known))
    rows = both.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull())
    rows = rows.select("shard", "page_id", "url", "payload", "length", "digest", "refers_to")
    rows.mapInPandas(write, "file string, records long, bytes long").write.parquet(f"{path}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} has the wrong length")
        yield fields, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives that the manifest below ``path`` lists, with digests checked.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _open(path)
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for b in batches:
            for file in b["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in _records(stream):
                        kind, digest = fields["WARC-Type"], base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} is damaged")
                        refers_to = fields.get("Refers-To-Page-ID")
                        rows.append((int(fields["Page-ID"]), fields["WARC-Target-URI"], payload, int(fields["Payload-Length"]), digest, kind, refers_to and int(refers_to)))
                        held += len(block)
                        if held > 4 << 20:
                            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = spark.read.schema("file string, records long, bytes long").parquet(f"{path}/manifest")
    # The list of files is small, but each file is work for a task of its own.
    return files.repartition(max(1, files.count())).mapInPandas(read, schema)
