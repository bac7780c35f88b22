"""Reports on wide rows."""

from __future__ import annotations

import re

from registry_lake.operators.quality import duplicate_profile


def test_repeated_rows_are_counted_without_moving_their_text(spark, capsys):
    rows = [("ab", "c", 1), ("a", "bc", 1), ("a", "bc", 1), ("a", "bc", 2), (None, "-", 1), ("-", None, 1), (None, None, None), (None, None, None), ("", None, 1)]
    profile = duplicate_profile(spark.createDataFrame(rows, "a string, b string, n int"))
    assert tuple(profile.first()) == (9, 7, 2, 2)
    capsys.readouterr()
    profile.explain()
    keys = re.findall(r"hashpartitioning\((.*)", capsys.readouterr().out)
    assert keys and not any(re.search(r"\b[ab]#", k) for k in keys)
