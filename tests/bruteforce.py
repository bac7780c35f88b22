"""Plain-Python restatements of the raw-line rules, for comparison."""

from __future__ import annotations

import re

import duckdb

SOURCES = {"nacimientos": (",", 12), "defunciones": ("|", 12), "rips": ("|", 20)}


def raw_lines(folder: str):
    con = duckdb.connect()
    rows = con.execute(f"SELECT source, file, line_no, line FROM read_parquet('{folder}/raw_lines.parquet')").fetchall()
    out = []
    for source, file, line_no, line in rows:
        text = bytes(line).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        out.append((source, file, line_no, text))
    return out


def split(text: str, sep: str) -> list[str]:
    return re.split(re.escape(sep) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', text)


def unquote(field: str):
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        field = field[1:-1].replace('""', '"')
    return field or None


def data_lines(folder: str):
    """(source, file, line_no, text, n_fields, valid) of non-header lines."""
    lines = raw_lines(folder)
    headers = {(s, f): t for s, f, n, t in lines if n == 1}
    out = []
    for s, f, n, t in lines:
        if headers.get((s, f)) == t:
            continue
        sep, width = SOURCES[s]
        nf = len(split(t, sep))
        out.append((s, f, n, t, nf, t != "" and nf == width))
    return out
