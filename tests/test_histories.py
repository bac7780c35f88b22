"""Histories against plain Python, and forecasts that never look ahead.  Rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from registry_lake.operators.histories import daily_census, merged_stays, numbered_history, seasonal_forecast, usual_range, with_earlier_dates
from registry_lake.queries import histories


def test_positions_of_a_very_frequent_person(spark):
    pick = random.Random(1)
    rows = [(pick.choice("aaaaaaaab"), pick.choice([None, 202001, 202002]), pick.choice("xy"), pick.choice([None, "", "é", "Z"])) for _ in range(500)]
    got = numbered_history(spark.createDataFrame(rows, "p string, m int, s string, d string"), "p", "m", ["s", "d"]).collect()
    for person in "ab":
        own = sorted((r for r in rows if r[0] == person), key=lambda r: (r[1] is None, r[1] or 0, r[2], r[3] is not None, r[3] or ""))
        assert sorted((r["position"], *tuple(r)[:4]) for r in got if r["p"] == person) == [(i, *r) for i, r in enumerate(own, 1)]


def test_persons_with_few_rows_are_numbered_after_one_shuffle(spark):
    pick = random.Random(2)
    people = ["often"] * 900 + [None] * 20 + [f"p{pick.randrange(1500)}" for _ in range(3000)]
    rows = [(p, pick.choice([None, 202001, 202002]), pick.choice("xy"), pick.choice([None, "", "é", "Z"])) for p in people]
    rows += rows[::7]  # some rows come twice
    got = numbered_history(spark.createDataFrame(rows, "p string, m int, s string, d string"), "p", "m", ["s", "d"])
    own = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is None, r[1] or 0, r[2], r[3] is not None, r[3] or "")):
        own.setdefault(r[0], []).append(r)
    assert sorted(map(str, got.select("position", "p", "m", "s", "d").toLocalIterator())) == sorted(
        str(Row(position=i, p=p, m=m, s=s, d=d)) for found in own.values() for i, (p, m, s, d) in enumerate(found, 1)
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(p#\d+, \d+\)", plan), "no shuffle by person alone"


def test_history_without_rows(spark):
    nothing = spark.createDataFrame([], "p string, m int, s string, d string")
    assert numbered_history(nothing, "p", "m", ["s", "d"]).collect() == []
    assert numbered_history(spark.createDataFrame([(None, 202001, "x", "y")], nothing.schema), "p", "m", ["s", "d"]).collect() == []


def test_only_earlier_dates_count(spark):
    day = date(2021, 1, 1)
    events = [("a", day + timedelta(k), k) for k in (0, 5, 9)] + [("b", day, 7)]
    doses = [("a", day + timedelta(k)) for k in (-3, -3, 5, 7, 9)] + [("c", day)]
    found = with_earlier_dates(spark.createDataFrame(events, "p string, d date, k int"), spark.createDataFrame(doses, "p string, d date"), "p", "d", "n", "last")
    assert {(r["k"], r["n"], r["last"] and (r["last"] - day).days) for r in found.collect()} == {(0, 1, -3), (5, 1, -3), (9, 3, 7), (7, 0, None)}


def test_years_without_cases_count_as_zero(spark):
    counts = spark.createDataFrame([("e", 2010, 4), ("e", 2013, 2), ("e", 2015, 9), ("e", 2016, 1)], "e string, y int, n long")
    found, usual = usual_range(counts, ["e"], "y", "n")
    assert {r["y"]: r["u"] for r in found.select("y", usual.alias("u")).collect()} == {2010: [0] * 5, 2013: [0, 0, 0, 0, 4], 2015: [0, 0, 0, 2, 4], 2016: [0, 0, 0, 2, 9]}


def test_forecasts_follow_season_and_level_and_ignore_later_months(spark):
    season = [10, 20, 30, 40, 50, 60, 60, 50, 40, 30, 20, 10]
    series = [x * (2 if k >= 60 else 1) for k, x in enumerate(season * 7)]
    for later in (0, 10**6):
        known = [x if k < 72 else later for k, x in enumerate(series)]
        row = spark.createDataFrame([(known,)], "s array<bigint>")
        for ahead in (1, 7, 12, 15):
            got = row.select(seasonal_forecast(F.col("s"), 72, F.lit(ahead)).alias("x")).first()["x"]
            assert got == pytest.approx(2 * season[(ahead - 1) % 12])
    assert spark.createDataFrame([([0] * 72,)], "s array<bigint>").select(seasonal_forecast(F.col("s"), 72, F.lit(1))).first()[0] == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_expected_encounters_are_near_those_of_the_year_before_the_pandemic(spark, data_root, tables):
    rows = histories.care_gap_by_category(spark, f"{data_root}/{tables}").collect()
    observed = {(r["category"], r["period_month"]): r["observed"] for r in rows}
    assert len(observed) == len(rows) and len({r["category"] for r in rows}) * 46 == len(rows)
    assert Counter(r["phase"] for r in rows)["check"] * 46 == 12 * len(rows)
    assert min(r["period_month"] for r in rows) == 201903 and max(r["period_month"] for r in rows) == 202212
    check = [r for r in rows if r["phase"] == "check"]
    encounters = spark.read.parquet(f"{data_root}/{tables}/encounters.parquet")
    categories = {r["code"]: r["category"] for r in spark.read.parquet(f"{data_root}/{tables}/dx_groups.parquet").collect()}
    before = Counter()
    for r in encounters.where("fechaid rlike '^20(18|19|20)'").select("fechaid", "dxprincipal").collect():
        code = "".join((r["dxprincipal"] or "").upper().replace(".", "").split())
        before[categories.get(code), r["fechaid"][:6]] += 1
    error = sum(abs(r["expected"] - r["observed"]) for r in check)
    naive = sum(abs(before[r["category"], str(r["period_month"] - 100)] - r["observed"]) for r in check)
    assert all(before[r["category"], str(r["period_month"])] == r["observed"] for r in check)
    assert error <= max(1.1 * naive, 0.05 * sum(r["observed"] for r in check))


def test_stays_become_episodes_and_a_census(spark):
    pick, start = random.Random(2), date(2021, 1, 1)
    stays = [(pick.choice("aaaab"), pick.choice([None, "x"]), start + timedelta(k := pick.randrange(60)), start + timedelta(k + pick.randrange(4))) for _ in range(40)]
    days = {(person, place, first + timedelta(k)) for person, place, first, last in stays for k in range((last - first).days + 1)}
    expected = {}
    for person, place, day in days:
        counts = expected.setdefault((place, day), [0, 0, 0])
        counts[0] += 1
        counts[1] += (person, place, day - timedelta(1)) not in days
        counts[2] += (person, place, day + timedelta(1)) not in days
    rows = spark.createDataFrame(stays + stays[:5], "person string, place string, first date, last date")
    found = daily_census(merged_stays(rows, ["person", "place"], "first", "last"), ["place"], "first", "last").collect()
    assert len(found) == len(expected)
    assert {(r["place"], r["day"]): [r["present"], r["admitted"], r["discharged"]] for r in found} == expected
