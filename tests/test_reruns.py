"""Reruns leave no old rows behind, and odd lines and archives stop nothing.  All inputs are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from registry_lake.functions.text import split_fields
from registry_lake.operators.graph import connected_components
from registry_lake.plans.marts_job import refresh_monthly_count
from registry_lake.sinks.parquet import replace_partitions
from registry_lake.sources.raw import read_text_lines


def test_replaced_partitions_without_new_rows_are_emptied(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a b%+.txt", "load"), (2, "a b%+.txt", "fix"), (3, "c", "load")], "v int, file string, batch string")
    same = F.col("file") == "a b%+.txt"
    replace_partitions(first, path, ["file", "batch"], same)
    replace_partitions(first.where("v = 1").withColumn("v", F.lit(9)), path, ["file", "batch"], same)
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [3, 9]
    replace_partitions(first.limit(0), path, ["file", "batch"], same)
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [3]


def test_a_year_that_lost_its_rows_leaves_the_mart(spark, tmp_path):
    path = str(tmp_path / "mart")
    refresh_monthly_count(spark, spark.createDataFrame([("201501",), ("201602",)], "fechaid string"), path)
    refresh_monthly_count(spark, spark.createDataFrame([("201602",)], "fechaid string"), path, [2015])
    assert [r["anio"] for r in spark.read.parquet(path).collect()] == [2016]


def test_lines_with_thousands_of_quoted_fields_split(spark):
    lines = ['a,"b,c",d', 'x,,"",', '"a,b', 'a"b,c"d,e', ",".join(['"q,r"'] * 20_000)]
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, t string").orderBy("i").select(split_fields(F.col("t"), ",")).collect()]
    assert got[:4] == [["a", '"b,c"', "d"], ["x", "", '""', ""], ['"a', "b"], ['a"b,c"d', "e"]]
    assert got[4] == ['"q,r"'] * 20_000


def _zip(name: str, text: bytes, **change) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(name, text)
    data = bytearray(out.getvalue())
    for at, value in change.get("patch", {}).items():
        data[at] = value
    return bytes(data)


def test_file_names_come_back_as_they_are(spark, tmp_path):
    (tmp_path / "a b+c%20.txt").write_bytes(b"x\ny\n")
    rows = read_text_lines(spark, [str(tmp_path)], "s").collect()
    assert {r["file"].rsplit("/", 1)[-1] for r in rows} == {"a b+c%20.txt"}


@pytest.mark.parametrize("n", [2, 40])
def test_a_chain_of_any_length_is_one_component(spark, n):
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101), (100, 100), (None, 5)], "a int, b int")
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(n + 1)} | {100: 100, 101: 100}
