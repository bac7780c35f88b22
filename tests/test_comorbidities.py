"""Comorbidity groups of persons against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from registry_lake.operators.codes import groups_held
from registry_lake.queries import codes

PREFIXES = [("E11", "diabetes"), ("E112", "renal"), ("N18", "renal"), ("I50", "heart"), ("C", "cancer"), ("B2", "unseen")]
DIAGNOSES = ["E119", "e11.2", " N18", "I50.0", "C509", "C", "J00", "", None]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with odd rows, and the encounters in it."""
    pick = random.Random(3)
    people = [None, "1", "", "often"] + [f"p{i}" for i in range(60)]
    rows = [(pick.choice(people), pick.choice(["202001", "202003", "202012", "202101", "x", None]), pick.choice(DIAGNOSES), pick.choice(DIAGNOSES)) for _ in range(300)]
    rows += [("often", "202005", pick.choice(DIAGNOSES), None) for _ in range(300)] + rows[::5]
    folder = str(tmp_path_factory.mktemp("comorbidities"))
    spark.createDataFrame(rows, "personaid string, fechaid string, dxprincipal string, dxegreso string").write.parquet(f"{folder}/encounters.parquet")
    spark.createDataFrame(PREFIXES, "prefix string, grp string").write.parquet(f"{folder}/comorbidity_codes.parquet")
    return folder, rows


def matches(rows):
    """``(person, period, group)`` of every diagnosis of a known person."""
    for person, period, *diagnoses in rows:
        for code in (re.sub(r"[.\s]", "", d.upper()) for d in diagnoses if d is not None and person not in (None, "1")):
            yield from ((person, period, group) for prefix, group in PREFIXES if code.startswith(prefix))


def test_progression_reads_the_starts_once(spark, tables):
    folder, rows = tables
    starts: dict[str, dict[str, int]] = {}
    for person, period, group in matches(rows):
        if period and period.isdigit():
            month = int(period[:4]) * 12 + int(period[4:])
            own = starts.setdefault(person, {})
            own[group] = min(month, own.get(group, month))
    expected = {}
    for a, b in permutations({g for _, g in PREFIXES}, 2):
        later = [own[b] - own[a] for own in starts.values() if a in own and b in own and own[b] > own[a]]
        alone = sum(a in own and b not in own for own in starts.values())
        expected[a, b] = (alone + len(later), len(later), pytest.approx(sum(later) / len(later)) if later else None)
    found = codes.comorbidity_progression(spark, folder)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[personaid", plan)) == 1


def test_groups_of_a_person_need_one_shuffle(spark, tables):
    folder, rows = tables
    expected: dict[str, set[str]] = {}
    for person, _, group in matches(rows):
        expected.setdefault(person, set()).add(group)
    found = codes.comorbidity_flags_per_person(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted((p, sorted(groups), len(groups)) for p, groups in expected.items())
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"hashpartitioning\(personaid", plan)) == 1


def test_many_groups_and_rows_without_one(spark):
    names = sorted(f"g{i}" for i in range(130))
    rows = [("all", n) for n in names] + [("all", None), ("none", None), (None, "g7"), ("ends", names[62]), ("ends", names[63]), ("ends", names[129])]
    found = groups_held(spark.createDataFrame(rows, "id string, grp string"), "id", names)
    assert {r["id"]: r["groups"] for r in found.collect()} == {"all": names, "none": [], None: ["g7"], "ends": [names[62], names[63], names[129]]}


def test_without_comorbidity_codes_nothing_is_found(spark, tables, tmp_path):
    spark.read.parquet(f"{tables[0]}/encounters.parquet").write.parquet(f"{tmp_path}/encounters.parquet")
    spark.createDataFrame([], "prefix string, grp string").write.parquet(f"{tmp_path}/comorbidity_codes.parquet")
    assert codes.comorbidity_progression(spark, str(tmp_path)).collect() == []
    assert codes.comorbidity_flags_per_person(spark, str(tmp_path)).collect() == []
