"""Writers: capped files, year partitions, per-year replacement, refusals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from registry_lake.operators.codes import DuplicateCodeError, require_unique_codes
from registry_lake.plans.marts_job import refresh_monthly_count
from registry_lake.queries import writes
from registry_lake.session import new_run_root
from registry_lake.sinks.parquet import write_capped


def test_capped_file_write_laws(spark, small):
    for r in writes.capped_file_write(spark, small).collect():
        assert r["max_rows_per_file"] <= 262_144
        assert r["files"] >= math.ceil(r["rows"] / 262_144)
        assert r["rows"] == spark.read.parquet(f"{small}/{r['source']}.parquet").count()


def test_capped_write_refuses_existing_path(spark):
    path = f"{new_run_root(spark, 'test-cap')}/t"
    df = spark.range(10).withColumn("v", F.col("id").cast("string"))
    write_capped(df, path, 3)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() == 4
    with pytest.raises(Exception):
        write_capped(df, path, 3)
    write_capped(df, path, 5, replace=True)
    assert spark.read.parquet(path).count() == 10


def test_year_partitions_round_trip_and_refresh(spark, small):
    enc = spark.read.parquet(f"{small}/encounters.parquet")
    path = f"{new_run_root(spark, 'test-years')}/enc"
    writes.write_by_year(enc, path)
    back = spark.read.parquet(path).drop("anio")
    assert back.exceptAll(enc).count() == 0 and enc.exceptAll(back).count() == 0
    mart = f"{new_run_root(spark, 'test-mart')}/m"
    refresh_monthly_count(spark, enc, mart)
    before = {(r["anio"], r["mes"]): r["total"] for r in spark.read.parquet(mart).collect()}
    doubled = enc.unionByName(enc.where(F.col("fechaid").startswith("2015")))
    refresh_monthly_count(spark, doubled, mart, years=[2015])
    after = {(r["anio"], r["mes"]): r["total"] for r in spark.read.parquet(mart).collect()}
    assert after == {k: v * (2 if k[0] == 2015 else 1) for k, v in before.items()}


def test_duplicate_code_mapping_refused(spark):
    mapping = spark.createDataFrame([("A00", "x"), ("A00", "y"), ("B01", "z")], "code string, category string")
    with pytest.raises(DuplicateCodeError):
        require_unique_codes(mapping)


def test_stage_to_marts_totals(spark, small):
    from registry_lake.queries.marts import stage_to_marts

    inputs = {
        "followups": "covid_followups", "cases": "disease_cases", "vaccinations": "vaccine_doses",
        "births": "births", "deaths": "deaths", "encounters": "encounters",
    }
    rows = stage_to_marts(spark, small).collect()
    assert len(rows) == 38 and len({r["mart"] for r in rows}) == 38
    for r in rows:
        table = next(t for prefix, t in inputs.items() if r["mart"].startswith(prefix))
        assert r["n_records"] == spark.read.parquet(f"{small}/{table}.parquet").count()
        assert 0 < r["n_groups"] <= r["n_records"]
