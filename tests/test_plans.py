"""Physical plans stay JVM-side and shuffle only where the work needs it."""

from logrefinery.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_or_cartesian(spark, sf001):
    plan = _plan(catalog.screen_events_structured(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedup_aggregates_partially_before_shuffle(spark, sf001):
    plan = catalog.dedup_first_received(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(catalog.stage_log_text(spark, sf001))
    assert "ReadSchema: struct<path:string,line_no:bigint,log_text:string>" in plan
