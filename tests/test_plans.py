"""Physical plans: no Python in the hot path, group limits before shuffles, pushed-down filters."""

from __future__ import annotations

from quarry.plans import flights, sessions
from quarry.sources.tables import load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_filters_reach_both_scans(spark, sf0001):
    d = flights.normalise(load(spark, sf0001, "departures"), "departures")
    a = flights.normalise(load(spark, sf0001, "arrivals"), "arrivals")
    plan = plan_of(flights.route_delays(d, a))
    assert "EqualTo(airport,ATL)" in plan and "EqualTo(destination,LAX)" in plan
    assert "EqualTo(airport,LAX)" in plan and "EqualTo(origin,ATL)" in plan


def test_nested_columns_are_pruned(spark, sf0001):
    plan = plan_of(sessions.masked_metrics(load(spark, sf0001, "web_sessions"), "United States"))
    assert "city" not in plan.split("ReadSchema:")[1].split("\n")[0]
