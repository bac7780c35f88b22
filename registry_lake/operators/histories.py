"""Ordered histories of persons, and events matched with what came before them.

A few person ids hold a large part of all rows.  For these, rows that are equal
in all that matters are counted before anything is ordered, and positions come
from the counts, so that no task ever gets all rows of such a person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A person with a larger share of all rows than this is numbered month by month.
FREQUENT_SHARE = 0.001


def numbered_history(events: DataFrame, person: str, period: str, details: Sequence[str], position: str = "position") -> DataFrame:
    """``events`` with each person's rows numbered from 1, by ``period`` (NULL last) and then ``details`` (NULL first).

    ``events`` has no columns but these; rows without a person are left out.
    Most persons have few rows, which are numbered where they meet after one
    shuffle.  The frequent ones, at most ``1 / FREQUENT_SHARE``, are found
    without a shuffle.  A few others may be among them, with the same result.
    """
    known = events.where(F.col(person).isNotNull())
    frequent = F.col(person).isin(known.freqItems([person], FREQUENT_SHARE).first()[0])
    ordered = Window.partitionBy(person).orderBy(F.asc_nulls_last(period), *(F.asc_nulls_first(c) for c in details))
    others = known.where(~frequent).select(person, period, *details, F.row_number().over(ordered).cast("long").alias(position))
    return others.unionByName(_numbered_by_month(known.where(frequent), person, period, details, position))


def _numbered_by_month(events: DataFrame, person: str, period: str, details: Sequence[str], position: str) -> DataFrame:
    """The same numbers for persons with very many rows.

    Equal rows are counted first.  A person's months are then numbered by their
    counts, and the rows of each month on their own, so a window holds either
    the months of one person or the different rows of one month.
    """
    distinct = events.groupBy(person, period, *details).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.unboundedPreceding, -1)

    months = distinct.groupBy(F.col(person).alias("_person"), F.col(period).alias("_period")).agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("_person").orderBy(F.asc_nulls_last("_period")).rowsBetween(*before)
    months = months.select("_person", "_period", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))

    within = Window.partitionBy(person, period).orderBy(*(F.asc_nulls_first(c) for c in details)).rowsBetween(*before)
    rows = distinct.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    placed = rows.join(months, (F.col(person) == F.col("_person")) & F.col(period).eqNullSafe(F.col("_period")))
    first = F.col("_earlier") + F.col("_before") + 1
    return placed.select(person, period, *details, F.explode(F.sequence(first, first + F.col("_n") - 1)).alias(position))


def with_earlier_dates(events: DataFrame, others: DataFrame, person: str, date: str, count: str, latest: str) -> DataFrame:
    """``events`` with the number of different ``date`` values that ``others`` has for the person before the event, and the latest of them.

    Both frames have ``person`` and ``date``.  Nothing is paired: the dates of
    both are put in one order per person and looked back on once.  Callers
    aggregate ``events`` by date, so that a person has as many rows as days.
    """
    marks = others.select(person, date).distinct().withColumn("_other", F.col(date))
    both = events.withColumn("_event", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    earlier = Window.partitionBy(person).orderBy(F.unix_date(date)).rangeBetween(Window.unboundedPreceding, -1)
    looked = both.withColumns({count: F.count("_other").over(earlier).cast("int"), latest: F.max("_other").over(earlier)})
    return looked.where("_event").drop("_event", "_other")


def usual_range(counts: DataFrame, keys: Sequence[str], year: str, value: str, years: int = 5) -> tuple[DataFrame, Column]:
    """``counts`` and an expression: the sorted values of the ``years`` years before, 0 for a year without a row.

    ``counts`` has one row per ``keys`` and ``year``.
    """
    earlier = Window.partitionBy(*keys).orderBy(year).rangeBetween(-years, -1)
    found = counts.withColumn("_earlier", F.collect_list(value).over(earlier))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(years) - F.size("_earlier"))
    return found, F.sort_array(F.concat("_earlier", missing))


def seasonal_forecast(series: Column, end: int, ahead: Column, years: int = 5) -> Column:
    """The value of a monthly ``series`` ``ahead`` months after its first ``end`` months, learned from these alone.

    The level is that of the last twelve months.  The season is the share that
    the calendar month had in the last ``years`` years, so one odd month moves
    the forecast by a fraction.  Without any count in these years it is 0.
    """
    known = F.slice(series, end - 12 * years + 1, 12 * years)
    level = F.aggregate(F.slice(series, end - 11, 12), F.lit(0).cast("long"), lambda a, x: a + x)
    total = F.aggregate(known, F.lit(0).cast("long"), lambda a, x: a + x)
    month = (ahead - 1) % 12
    same = F.aggregate(F.filter(known, lambda _, i: i % 12 == month), F.lit(0).cast("long"), lambda a, x: a + x)
    return F.coalesce(F.try_divide(level * same, total), F.lit(0.0))


def merged_stays(stays: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """``keys``, ``first`` and ``last`` day of the episodes that stays form when they overlap or follow on the next day.

    Stays that begin on one day are reduced to the longest before anything is
    ordered, so a very frequent person has at most one row per day and place.
    """
    longest = stays.groupBy(*keys, first).agg(F.max(last).alias(last))
    ordered = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = longest.withColumn("_new", F.coalesce(F.col(first) > F.date_add(reached, 1), F.lit(True)).cast("int"))
    numbered = begins.withColumn("_episode", F.sum("_new").over(ordered))
    return numbered.groupBy(*keys, "_episode").agg(F.min(first).alias(first), F.max(last).alias(last)).drop("_episode")


def daily_census(episodes: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """Per ``keys`` and ``day`` with anyone there: how many are ``present``, ``admitted`` and ``discharged``.

    Admissions and discharges are counted per day first; who is present follows
    from their running sums.  No episode is spread over its days.
    """
    moves = F.inline(F.array(*(F.struct(F.col(d).alias("day"), F.lit(a).alias("a"), F.lit(1 - a).alias("d")) for d, a in ((first, 1), (last, 0)))))
    daily = episodes.select(*keys, moves).groupBy(*keys, "day").agg(F.sum("a").alias("admitted"), F.sum("d").alias("discharged"))
    ordered = Window.partitionBy(*keys).orderBy("day")
    stay = F.sum(F.col("admitted") - F.col("discharged")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    daily = daily.withColumns({"_stay": stay, "_next": F.lead("day").over(ordered)})
    moved = F.struct("day", (F.col("_stay") + F.col("discharged")).alias("present"), "admitted", "discharged")
    none = F.lit(0).cast("long")
    quiet = F.when(
        (F.col("_stay") > 0) & (F.date_diff("_next", "day") > 1),
        F.transform(
            F.sequence(F.date_add("day", 1), F.date_sub("_next", 1)),
            lambda day: F.struct(day.alias("day"), F.col("_stay").alias("present"), none.alias("admitted"), none.alias("discharged")),
        ),
    )
    return daily.select(*keys, F.inline(F.concat(F.array(moved), F.coalesce(quiet, F.array()))))
