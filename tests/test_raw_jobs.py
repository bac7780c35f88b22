"""Raw-zone queries against plain-Python restatements of their rules."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from registry_lake.plans.repairing import repair_to_stage
from registry_lake.plans.staging import raw_to_stage
from registry_lake.queries import raw
from tests import bruteforce as bf

TABLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_well_formed_rows(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = Counter(
        (f, n, *[bf.unquote(x) for x in bf.split(t, ",")])
        for s, f, n, t, nf, ok in bf.data_lines(folder)
        if s == "nacimientos" and ok
    )
    got = Counter(tuple(r) for r in raw.well_formed_rows(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_file_header_check(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = bf.raw_lines(folder)
    heads = {(s, f): t for s, f, n, t in lines if n == 1}
    first = {}
    for (s, f), t in sorted(heads.items(), key=lambda kv: kv[0][1]):
        first.setdefault(s, t)
    want = {
        (s, f, t, len(t.split(bf.SOURCES[s][0])), len(t.split(bf.SOURCES[s][0])) == bf.SOURCES[s][1], t == first[s])
        for (s, f), t in heads.items()
    }
    got = {tuple(r) for r in raw.file_header_check(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_first_rows_per_file(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    per_file = {}
    for s, f, n, t, nf, ok in sorted(bf.data_lines(folder), key=lambda r: (r[1], r[2])):
        per_file.setdefault(f, [])
        if len(per_file[f]) < 5:
            per_file[f].append((s, f, n, t))
    want = Counter(x for rows in per_file.values() for x in rows)
    got = Counter(tuple(r) for r in raw.first_rows_per_file(spark, folder).collect())
    assert got == want


def _rules(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT source, rule_order, search, replacement FROM read_parquet('{folder}/repair_rules.parquet')"
    ).fetchall()
    by_source = {}
    for s, o, a, b in sorted(rows):
        by_source.setdefault(s, []).append((a, b))
    return by_source


@pytest.mark.parametrize("tables", TABLES)
def test_repair_preview(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rules = _rules(folder)
    want = Counter()
    for s, f, n, t, nf, ok in bf.data_lines(folder):
        if ok:
            continue
        text = t.strip()
        for a, b in rules.get(s, []):
            text = text.replace(a, b)
        sep, width = bf.SOURCES[s]
        k = len(bf.split(text, sep))
        want[(s, f, n, text, k, text != "" and k == width)] += 1
    got = Counter(tuple(r) for r in raw.repair_preview(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_reject_text_export(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = bf.raw_lines(folder)
    want = {}
    for s in {x[0] for x in lines}:
        header = min((f, t) for src, f, n, t in lines if src == s and n == 1)[1]
        rejects = sorted((f, n, t) for src, f, n, t, nf, ok in bf.data_lines(folder) if src == s and not ok)
        body = [header] + [t for _, _, t in rejects]
        want[s] = (len(body), sum(len(x.encode("latin-1", "replace")) + 1 for x in body))
    got = {r["source"]: (r["lines"], r["bytes"]) for r in raw.reject_text_export(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_stage_counts_reconcile(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = Counter()
    for s, f, n, t, nf, ok in bf.data_lines(folder):
        want[(s, "valid" if ok else "rejected")] += 1
    for r in raw.raw_to_stage(spark, folder).collect():
        assert r["lines_read"] == r["valid"] + r["rejected"]
        assert r["valid"] == want[(r["source"], "valid")]
        assert r["rejected"] == want[(r["source"], "rejected")]


def test_csv_to_parquet_rows(spark, small):
    want = Counter((s, f) for s, f, n, t, nf, ok in bf.data_lines(small) if t != "")
    got = {(r["source"], r["file"]): r["rows"] for r in raw.csv_to_parquet(spark, small).collect()}
    assert got == dict(want)
