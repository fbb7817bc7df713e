"""Jobs whose output is approximate or drawn at random, checked against their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.plans import flights, sessions
from quarry.sources.tables import load


def within(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_visitor_reach_within_tolerance(spark, sf001):
    raw = load(spark, sf001, "web_sessions")
    exact = {r[0]: r[1] for r in raw.groupBy("geoNetwork.country").agg(F.count_distinct("fullVisitorId")).collect()}
    for r in sessions.visitor_reach_by_country(spark, sf001).collect():
        assert within(r["visitors"], exact[r["country"]])


def rank_ok(values, returned, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == returned]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_delay_percentiles_are_close_in_rank(spark, sf001):
    groups = {}
    for r in load(spark, sf001, "arrivals").where("delay_mins IS NOT NULL").select("airport", "delay_mins").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in flights.flight_delay_percentiles(spark, sf001).collect():
        assert r["flights"] == len(groups[r["airport"]])
        assert rank_ok(groups[r["airport"]], r["p50"], 0.5) and rank_ok(groups[r["airport"]], r["p90"], 0.9)


def test_tail_rotation_legs_are_consecutive(spark, sf001):
    legs = flights.tail_rotation_delays(spark, sf001)
    per_day = legs.groupBy("tail_no", "date").agg(F.count("*").alias("n"), F.max("leg").alias("last"))
    assert per_day.where("n <> last").count() == 0
    assert legs.where("leg = 1 AND inbound_delay IS NOT NULL").count() == 0
    assert legs.where("propagated_delay > inbound_delay").count() == 0
