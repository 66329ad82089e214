"""How the daily extremes are computed."""

from stationflow.operators import reports
from stationflow.sources.tables import SCHEMAS


def test_readings_are_spread_before_they_are_sorted(spark):
    # Rows computed by a range, as a plan over no rows would be left out.
    raw = spark.range(1).selectExpr(*[f"if(id = 0, null, cast(id as string)) :: {f.dataType.simpleString()} {f.name}" for f in SCHEMAS["raw_weather"]])
    plan = reports.daily_extremes(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]
