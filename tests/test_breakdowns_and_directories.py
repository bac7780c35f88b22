"""Encounter tables summed from finer ones, refresh of chosen years, and staging from text directories.  Inputs are made up."""

from __future__ import annotations

import random
from collections import Counter

from registry_lake.operators.marts import breakdown_parents
from registry_lake.plans.marts_job import read_breakdown_marts, refresh_breakdown_marts, write_breakdown_marts
from registry_lake.queries.writes import write_by_year
from registry_lake.registries import ENCOUNTER_BREAKDOWNS, ENCOUNTER_DIMENSIONS
from registry_lake.sources.tables import select_periods

# The keys of each table after year and month.
BREAKDOWNS = [
    [], ["sexodesc"], ["municipiocd"], ["tipoeventoripsdesc"], ["tipodiagnosticoprincipalcd"], ["dxprincipal"], ["codigoprocedimiento"],
    ["municipiocd", "sexodesc"], ["tipoeventoripsdesc", "sexodesc"], ["edad"],
    ["municipiocd", "tipoeventoripsdesc", "dxprincipal", "sexodesc", "edad"], ["sexodesc", "edad"],
]
PERIODS = {"201501": (2015, 1), "201612": (2016, 12), "2016": (2016, None), "x": (None, None), None: (None, None), "201713": (2017, 13)}


def encounters(spark, n: int = 400):
    pick = random.Random(3)
    rows = [(pick.choice(list(PERIODS)), *(pick.choice([None, "", "a", "b"]) for _ in ENCOUNTER_DIMENSIONS)) for _ in range(n)]
    return rows, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("fechaid", *ENCOUNTER_DIMENSIONS)))


def counted(rows) -> Counter:
    found = Counter()
    for period, *values in rows:
        for n, keys in enumerate(BREAKDOWNS, start=1):
            found[(n, *PERIODS[period], *(v if d in keys else None for d, v in zip(ENCOUNTER_DIMENSIONS, values)))] += 1
    return found


def stored(spark, root) -> dict:
    rows = [tuple(r) for r in read_breakdown_marts(spark, root).collect()]
    found = {r[:-1]: r[-1] for r in rows}
    assert len(found) == len(rows)
    return found


def test_twelve_tables_with_null_keys(spark, tmp_path):
    rows, table = encounters(spark)
    write_breakdown_marts(spark, table, str(tmp_path))
    assert stored(spark, tmp_path) == counted(rows)
    parents = breakdown_parents(ENCOUNTER_BREAKDOWNS)
    assert sorted(n for n, parent in parents.items() if parent is None) == [5, 7, 11]


def test_chosen_years_are_refreshed_and_others_stay(spark, tmp_path):
    rows, table = encounters(spark)
    write_by_year(table, f"{tmp_path}/stage")
    refresh_breakdown_marts(spark, spark.read.parquet(f"{tmp_path}/stage"), f"{tmp_path}/marts")
    assert stored(spark, f"{tmp_path}/marts") == counted(rows)
    write_by_year(table.where("fechaid != '201501'").unionByName(table.where("fechaid like '201%'")).where("fechaid != '201501'"), f"{tmp_path}/changed")
    changed = spark.read.parquet(f"{tmp_path}/changed")
    want = {k: 2 * n if k[1] == 2016 else n for k, n in counted(rows).items() if k[1] != 2015}
    for _ in range(2):
        refresh_breakdown_marts(spark, changed, f"{tmp_path}/marts", [2015, 2016])
        assert stored(spark, f"{tmp_path}/marts") == want
    plan = select_periods(changed, [2015, 2016])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [anio" in plan
