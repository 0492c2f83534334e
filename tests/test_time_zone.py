"""Meter times carry no time zone: results must not depend on the session's."""

from __future__ import annotations

import pytest

from tripcast.plans import reports, trip_reports

QUERIES = [trip_reports.calendar_features_report, trip_reports.nearest_pickup_hour_report,
           trip_reports.trailing_trip_count_report, reports.duration_mismatches_report]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_under_any_session_zone(spark, small, fn):
    results = []
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, fn(spark, small).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
