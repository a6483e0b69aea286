"""Plan checks: the fact build stays distributed and JVM-side."""

from foglamp.plans import star
from foglamp.plans.warehouse import Warehouse
from foglamp.sources.landing import Landing


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_fact_build_plan(spark, sf001, capsys):
    tables = Warehouse(spark, sf001)
    plan = _plan(star.fact_pairs_from_located(tables.located_incidents(), tables.dims()), capsys)
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortMergeJoin" not in plan  # written tables are small enough here for Spark to broadcast them
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, sf001, capsys):
    inc = Landing(spark, sf001).incidents().select("month", "falls_within")
    schema = _plan(inc, capsys).split("ReadSchema:")[-1]
    assert "falls_within" in schema and "location" not in schema and "context" not in schema
