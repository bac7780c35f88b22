"""Tables written by year."""

from __future__ import annotations

from registry_lake.plans.marts_job import write_breakdown_marts
from registry_lake.queries.writes import write_by_year
from registry_lake.registries import ENCOUNTER_DIMENSIONS
from registry_lake.sinks.parquet import overwrite


def test_rows_are_not_sorted_by_year_to_be_written(spark, tmp_path):
    """A task keeps the files of several years open, so each year's rows stay in their order and the setting is restored."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []
    rows = spark.createDataFrame([(f"{2010 + i % 5}01", i) for i in range(100)], "fechaid string, i long").coalesce(1)

    class Watched:
        sparkSession = spark

        def withColumn(self, *args):
            self.rows = rows.withColumn(*args)
            return self

        @property
        def write(self):
            seen.append(int(spark.conf.get(setting)))
            return self.rows.write

    write_by_year(Watched(), str(tmp_path / "t"))
    assert seen == [64] and spark.conf.get(setting) == before
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("anio").count().where("count = 20").count() == 5


def test_breakdowns_are_not_sorted_by_partition_to_be_written(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []
    encounters = spark.createDataFrame([(f"{2010 + i % 5}01", *[str(i)] * len(ENCOUNTER_DIMENSIONS)) for i in range(10)], ["fechaid", *ENCOUNTER_DIMENSIONS])

    def write(df, path):
        seen.append(int(spark.conf.get(setting)))
        overwrite(df, path, ["anio"])

    write_breakdown_marts(spark, encounters, str(tmp_path), write)
    assert seen == [64] * 12 and spark.conf.get(setting) == before
