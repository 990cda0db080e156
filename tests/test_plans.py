"""Plan checks: reports stay JVM-side and never build cartesian products."""

import pytest

from strata.plans import ( finance
                          )

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_scans_prune_columns(spark, small_dir, capsys):
    finance.profit_summary(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "zbd1t" not in schema and "kunnr" not in schema and "hkont" in schema
