"""Approximate queries within their stated error; id components against union-find."""

from __future__ import annotations

import math

import duckdb

from registry_lake.queries import vaccines, windows
from tests.oracle import sql_rows


def test_cost_quantiles_rank(spark, medium):
    costs = {}
    for t, c in sql_rows(
        "SELECT tipoeventoripsdesc, CAST(replace(costoconsulta, ',', '.') AS DOUBLE) FROM encounters "
        "WHERE regexp_full_match(costoconsulta, '[0-9]+([.,][0-9]+)?')",
        medium,
    ):
        costs.setdefault(t, []).append(c)
    for r in windows.encounter_cost_quantiles(spark, medium).collect():
        values = sorted(costs[r["tipoeventoripsdesc"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = values.index(r[col]) + 1
            hi = n - values[::-1].index(r[col])
            assert lo - slack <= target <= hi + slack


def test_id_link_components(spark, small):
    con = duckdb.connect()
    edges = con.execute(
        f"SELECT DISTINCT idanonimizado, personabasicaid FROM read_parquet('{small}/vaccine_doses.parquet') "
        "WHERE idanonimizado IS NOT NULL AND personabasicaid IS NOT NULL AND personabasicaid <> '1'"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("anon", a))] = find(("link", b))
    smallest = {}
    for node in list(parent):
        if node[0] == "link":
            root = find(node)
            smallest[root] = min(smallest.get(root, node[1]), node[1])
    want = {(k, n, smallest[find((k, n))]) for k, n in parent}
    got = {tuple(r) for r in vaccines.id_link_components(spark, small).collect()}
    assert got == want
