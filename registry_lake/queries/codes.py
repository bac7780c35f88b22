"""Diagnosis-code queries: disease categories, comorbidity groups, code quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.codes import code_format_ok, normalize_code
from registry_lake.functions.ids import valid_id
from registry_lake.functions.periods import month_index, month_key, period_columns
from registry_lake.operators import codes
from registry_lake.operators.marts import with_period
from registry_lake.queries.sql import (
    compact_month_sql,
    compact_year_sql,
    date_month_sql,
    date_year_sql,
    month_key_sql,
    normalized_code_sql,
    valid_id_sql,
)
from registry_lake.sources.tables import read_table

_CODE = normalized_code_sql("dxprincipal")
_WELL_FORMED_SQL = "regexp_full_match({c}, '[A-Z][0-9]{{2}}[0-9A-Z]?')"


DX_CATEGORY_ASSIGN_SQL = f"""
SELECT dxprincipal AS raw_code, {_CODE} AS code, g.category, CAST(count(*) AS BIGINT) AS rows
FROM encounters LEFT JOIN dx_groups g ON g.code = {_CODE}
WHERE dxprincipal IS NOT NULL GROUP BY ALL
"""


def dx_category_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored principal-diagnosis value with its normal form, category and rows."""
    enc = read_table(spark, tables_dir, "encounters").select("dxprincipal")
    raw = enc.where(F.col("dxprincipal").isNotNull()).groupBy("dxprincipal").agg(F.count(F.lit(1)).alias("rows"))
    mapped = codes.assign_category(raw, "dxprincipal", read_table(spark, tables_dir, "dx_groups"))
    return mapped.select(F.col("dxprincipal").alias("raw_code"), "code", "category", "rows")


ENCOUNTER_CATEGORY_MONTHLY_SQL = f"""
SELECT {compact_year_sql('fechaid')} AS anio, {compact_month_sql('fechaid')} AS mes, g.category,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(DISTINCT CASE WHEN {valid_id_sql('personaid')} THEN personaid END) AS BIGINT) AS persons
FROM encounters LEFT JOIN dx_groups g ON g.code = {_CODE} GROUP BY ALL
"""


def encounter_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters and distinct known persons per month and disease category."""
    enc = read_table(spark, tables_dir, "encounters").select("fechaid", "dxprincipal", "personaid")
    mapped = codes.assign_category(enc, "dxprincipal", read_table(spark, tables_dir, "dx_groups"))
    return with_period(mapped, "fechaid", "compact").groupBy("anio", "mes", "category").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct(F.when(valid_id(F.col("personaid")), F.col("personaid"))).alias("persons"),
    )


DX_GROUP_SUMMARY_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS codes,
       CAST(count(*) FILTER (WHERE length(code) = 3) AS BIGINT) AS codes_3,
       CAST(count(*) FILTER (WHERE length(code) = 4) AS BIGINT) AS codes_4,
       CAST(count(*) FILTER (WHERE NOT {_WELL_FORMED_SQL.format(c='code')}) AS BIGINT) AS malformed
FROM dx_groups GROUP BY category
"""


def dx_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates the disease mapping (each code once) and sizes each category."""
    mapping = codes.require_unique_codes(read_table(spark, tables_dir, "dx_groups"))
    code = F.col("code")
    return mapping.groupBy("category").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.length(code) == 3).alias("codes_3"),
        F.count_if(F.length(code) == 4).alias("codes_4"),
        F.count_if(~code_format_ok(code)).alias("malformed"),
    )


DX_CODE_QUALITY_SQL = f"""
WITH t AS (
  SELECT dxprincipal, {_CODE} AS code FROM encounters),
s AS (
  SELECT dxprincipal,
         CASE WHEN code IS NULL OR code = '' THEN 'missing'
              WHEN NOT {_WELL_FORMED_SQL.format(c='code')} THEN 'bad_format'
              WHEN g.code IS NULL THEN 'unmapped' ELSE 'mapped' END AS status
  FROM t LEFT JOIN dx_groups g USING (code))
SELECT status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT dxprincipal) AS BIGINT) AS distinct_raw
FROM s GROUP BY status
"""


def dx_code_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal-diagnosis codes as missing, bad_format, unmapped or mapped."""
    enc = read_table(spark, tables_dir, "encounters").select("dxprincipal")
    # Classify each distinct stored value once, then weight by its rows.
    raw = enc.groupBy("dxprincipal").agg(F.count(F.lit(1)).alias("n"))
    mapped = codes.assign_category(raw, "dxprincipal", read_table(spark, tables_dir, "dx_groups"), out="_cat")
    code = F.col("code")
    status = (
        F.when(code.isNull() | (code == ""), "missing")
        .when(~code_format_ok(code), "bad_format")
        .when(F.col("_cat").isNull(), "unmapped")
        .otherwise("mapped")
    )
    return mapped.withColumn("status", status).groupBy("status").agg(
        F.sum("n").cast("long").alias("rows"), F.count("dxprincipal").alias("distinct_raw")
    )


DEATH_CAUSE_CATEGORY_SQL = f"""
SELECT {date_year_sql('fechadefuncion')} AS anio, {date_month_sql('fechadefuncion')} AS mes, g.category,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT idanonimizado) AS BIGINT) AS persons
FROM vaccine_doses LEFT JOIN dx_groups g ON g.code = {normalized_code_sql('causabasicadefuncion')}
WHERE fechadefuncion IS NOT NULL GROUP BY ALL
"""


def death_cause_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deaths of vaccinated persons by disease category of the underlying cause."""
    vac = read_table(spark, tables_dir, "vaccine_doses").select("fechadefuncion", "causabasicadefuncion", "idanonimizado")
    died = vac.where(F.col("fechadefuncion").isNotNull())
    mapped = codes.assign_category(died, "causabasicadefuncion", read_table(spark, tables_dir, "dx_groups"))
    return with_period(mapped, "fechadefuncion", "date").groupBy("anio", "mes", "category").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("idanonimizado").alias("persons")
    )


TOP_DX_BY_MUNICIPALITY_SQL = f"""
WITH c AS (SELECT municipiocd, {_CODE} AS code, count(*) AS rows FROM encounters
           WHERE municipiocd IS NOT NULL AND dxprincipal IS NOT NULL AND {_CODE} <> '' GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY municipiocd ORDER BY rows DESC, code) AS position FROM c)
SELECT municipiocd, CAST(position AS INTEGER) AS position, code, CAST(rows AS BIGINT) AS rows FROM k WHERE position <= 5
"""


def top_dx_by_municipality(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent normalised principal diagnoses per municipality."""
    enc = read_table(spark, tables_dir, "encounters").select("municipiocd", "dxprincipal")
    coded = enc.where(F.col("municipiocd").isNotNull()).withColumn("code", normalize_code(F.col("dxprincipal")))
    counts = coded.where(F.col("code").isNotNull() & (F.col("code") != "")).groupBy("municipiocd", "code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("municipiocd").orderBy(F.col("rows").desc(), F.col("code").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= top)
        .select("municipiocd", F.col("position").cast("int"), "code", "rows")
    )


_DIAGNOSES_SQL = f"""
SELECT personaid, fechaid, {normalized_code_sql('dxprincipal')} AS code FROM encounters WHERE {valid_id_sql('personaid')}
UNION ALL
SELECT personaid, fechaid, {normalized_code_sql('dxegreso')} AS code FROM encounters WHERE {valid_id_sql('personaid')}
"""

COMORBIDITY_FLAGS_PER_PERSON_SQL = f"""
WITH d AS ({_DIAGNOSES_SQL}),
m AS (SELECT DISTINCT personaid, c.grp FROM d JOIN comorbidity_codes c ON starts_with(d.code, c.prefix))
SELECT personaid, list_sort(list(grp)) AS groups, CAST(count(*) AS INTEGER) AS n_groups FROM m GROUP BY personaid
"""


def _diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(personaid, fechaid, code)``: both diagnosis columns of encounters with a valid id."""
    enc = read_table(spark, tables_dir, "encounters").select("personaid", "fechaid", "dxprincipal", "dxegreso")
    valid = enc.where(valid_id(F.col("personaid")))
    both = F.array(normalize_code(F.col("dxprincipal")), normalize_code(F.col("dxegreso")))
    return valid.select("personaid", "fechaid", F.explode(both).alias("code")).where(F.col("code").isNotNull())


def comorbidity_flags_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the sorted comorbidity groups of any of their diagnoses."""
    dx = _diagnoses(spark, tables_dir).select("personaid", "code")  # matched before any shuffle, as few codes have a group
    prefixes = read_table(spark, tables_dir, "comorbidity_codes")
    names = prefixes.agg(F.sort_array(F.collect_set("grp"))).first()[0]  # as few as the lookup has groups
    held = codes.groups_held(codes.comorbidity_matches(dx, prefixes), "personaid", names)
    return held.select("personaid", "groups", F.size("groups").alias("n_groups"))


COMORBIDITY_PREVALENCE_BY_YEAR_SQL = f"""
WITH d AS (SELECT personaid, {compact_year_sql('fechaid')} AS anio, code FROM ({_DIAGNOSES_SQL})),
att AS (SELECT {compact_year_sql('fechaid')} AS anio, count(DISTINCT personaid) AS attended FROM encounters
        WHERE {valid_id_sql('personaid')} AND {compact_year_sql('fechaid')} IS NOT NULL GROUP BY 1),
m AS (SELECT anio, c.grp, count(DISTINCT personaid) AS persons FROM d JOIN comorbidity_codes c ON starts_with(d.code, c.prefix)
      WHERE anio IS NOT NULL GROUP BY ALL)
SELECT anio, grp, CAST(persons AS BIGINT) AS persons, CAST(attended AS BIGINT) AS attended, persons / attended AS share
FROM m JOIN att USING (anio)
"""


def comorbidity_prevalence_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and comorbidity group: matching persons, all attended persons, share."""
    from registry_lake.functions.periods import compact_year

    enc = read_table(spark, tables_dir, "encounters").select("personaid", "fechaid")
    attended = (
        enc.where(valid_id(F.col("personaid")))
        .select(compact_year(F.col("fechaid")).alias("anio"), "personaid")
        .where(F.col("anio").isNotNull())
        .groupBy("anio")
        .agg(F.count_distinct("personaid").alias("attended"))
    )
    dx = (
        _diagnoses(spark, tables_dir)
        .select("personaid", compact_year(F.col("fechaid")).alias("anio"), "code")
        .where(F.col("anio").isNotNull())
    )
    matched = codes.comorbidity_matches(dx, read_table(spark, tables_dir, "comorbidity_codes"))
    persons = matched.groupBy("anio", "grp").agg(F.count_distinct("personaid").alias("persons"))
    return persons.join(attended, "anio").select(
        "anio", "grp", "persons", "attended", (F.col("persons") / F.col("attended")).alias("share")
    )


COMORBIDITY_PROGRESSION_SQL = f"""
WITH d AS (SELECT personaid, {month_key_sql('encounters')} AS k, code FROM ({_DIAGNOSES_SQL})),
s AS (SELECT personaid, c.grp, min(k // 100 * 12 + k % 100) AS start FROM d JOIN comorbidity_codes c ON starts_with(d.code, c.prefix)
      WHERE k IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT grp FROM comorbidity_codes)
SELECT f.grp AS from_group, t.grp AS to_group,
       CAST(count(a.personaid) FILTER (b.start IS NULL OR b.start > a.start) AS BIGINT) AS at_risk,
       CAST(count(*) FILTER (b.start > a.start) AS BIGINT) AS progressed, avg(b.start - a.start) FILTER (b.start > a.start) AS mean_months
FROM g f JOIN g t ON f.grp <> t.grp LEFT JOIN s a ON a.grp = f.grp LEFT JOIN s b ON b.personaid = a.personaid AND b.grp = t.grp
GROUP BY ALL
"""


def comorbidity_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which comorbidity groups follow which in the same person, how often and after how many months.

    A person has one start per group, so pairs are formed within a short array
    and counted before they are shuffled.  Until then groups are numbers, which
    take less room than their names.  A group paired with itself counts the
    persons who have it, so the starts are read once.
    """
    prefixes = read_table(spark, tables_dir, "comorbidity_codes")
    groups = prefixes.agg(F.sort_array(F.collect_set("grp")).alias("groups"))  # one row, as long as the lookup has groups
    pairs = groups.select("groups", F.explode("groups").alias("from_group")).select("from_group", F.explode("groups").alias("to_group"))
    names = F.array(*map(F.lit, groups.first()["groups"])).cast("array<string>")
    numbered = prefixes.select("prefix", F.array_position(names, F.col("grp")).cast("int").alias("grp"))

    month = month_index(month_key(*period_columns(F.col("fechaid"), "compact")))
    dated = _diagnoses(spark, tables_dir).select("personaid", month.alias("month"), "code").where("month is not null")
    starts = codes.comorbidity_matches(dated, numbered).groupBy("personaid", "grp").agg(F.min("month").alias("start"))
    persons = starts.groupBy("personaid").agg(F.map_from_entries(F.collect_list(F.struct("grp", "start"))).alias("starts"))

    held = persons.select("starts", F.explode("starts").alias("from", "start"))
    both = held.select("from", "start", F.explode("starts").alias("to", "later"))
    months = F.col("later") - F.col("start")
    counted = both.groupBy("from", "to").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(months <= 0).alias("before"),
        F.count_if(months > 0).alias("progressed"),
        F.avg(F.when(months > 0, months)).alias("mean_months"),
    )
    followed = counted.withColumns({"from_group": F.element_at(names, F.col("from")), "to_group": F.element_at(names, F.col("to"))})
    having = F.max(F.when(F.col("from_group") == F.col("to_group"), F.col("persons"))).over(Window.partitionBy("from_group"))
    found = pairs.join(followed, ["from_group", "to_group"], "left").withColumn("persons", having).where("from_group != to_group")
    none = F.lit(0).cast("long")
    at_risk = F.coalesce("persons", none) - F.coalesce("before", none)
    return found.select("from_group", "to_group", at_risk.alias("at_risk"), F.coalesce("progressed", none).alias("progressed"), "mean_months")
