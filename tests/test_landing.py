"""Archive landing against Python's zipfile, including the odd archives."""

from __future__ import annotations

import io
import re
import zipfile

import duckdb
import pytest

from registry_lake.queries import landing


def expected(folder):
    con = duckdb.connect()
    archives = con.execute(f"SELECT path, content FROM read_parquet('{folder}/archives.parquet')").fetchall()
    landed = {p.rsplit("/", 1)[-1] for (p,) in con.execute(f"SELECT path FROM read_parquet('{folder}/landed_files.parquet')").fetchall()}
    outcomes, lines = {}, {}
    for path, content in archives:
        if not re.match(r"^RIPS_.*\.zip$", path.rsplit("/", 1)[-1]):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            members = [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".txt")]
        except zipfile.BadZipFile:
            outcomes[path] = ("corrupt", None, None, None)
            continue
        if not members:
            outcomes[path] = ("no_text_member", None, None, None)
            continue
        info = members[0]
        name = info.filename.rsplit("/", 1)[-1]
        data = zf.read(info)
        if data:
            parts = data.split(b"\n")
            if parts[-1] == b"":
                parts.pop()
            lines[path] = [(name, i + 1, p.decode("latin-1").removesuffix("\r")) for i, p in enumerate(parts)]
        if name in landed:
            outcomes[path] = ("already_landed", name, None, None)
        elif info.file_size == 0:
            outcomes[path] = ("empty", name, None, None)
        else:
            n = data.count(b"\n") + (0 if data.endswith(b"\n") else 1)
            outcomes[path] = ("landed", name, len(data), n)
    return outcomes, lines


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_land_archives(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want, _ = expected(folder)
    got = {r["path"]: (r["status"], r["member"], r["bytes"], r["lines"]) for r in landing.land_archives(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_zip_text_lines(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    _, lines = expected(folder)
    want = sorted((p, m, n, t) for p, rows in lines.items() for m, n, t in rows)
    got = sorted(tuple(r) for r in landing.zip_text_lines(spark, folder).collect())
    assert got == want


def test_archives_to_stage_counts(spark, small):
    outcomes, lines = expected(small)
    got = {r["path"]: r for r in landing.archives_to_stage(spark, small).collect()}
    assert set(got) == {p for p, o in outcomes.items() if o[0] == "landed"}
    for path, r in got.items():
        header = lines[path][0][2]
        data = [t for _, _, t in lines[path] if t != header]
        assert r["lines_read"] == len(data) == r["valid"] + r["rejected"]
