"""Stage views, nested records and the maxima row."""

from __future__ import annotations

from taxilens.operators import scoring
from taxilens.plans.common import enriched


def test_global_maxima_match_groups(spark, sf001):
    stats = scoring.group_stats(enriched(spark, sf001)).cache()
    top = scoring.global_maxima(stats).first()
    ratios = scoring.group_ratios(stats).collect()
    rows = stats.collect()
    stats.unpersist()
    assert top["max_avg_time"] == max(r["avg_time"] for r in rows)
    assert top["max_trip_fare"] == max(r["max_fare"] for r in rows)
    assert top["max_passengers_per_driver"] == max(r["passengers_per_driver"] for r in ratios)
