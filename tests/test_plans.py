"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tripcast.plans import trip_reports
from tripcast.plans.trip_reports import feature_model
from tripcast.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_base_features_are_one_narrow_projection(spark, small):
    fm = feature_model(spark, small)
    plan = plan_text(fm.base_features(read_table(spark, small, "test_trips")))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan


def test_scans_read_only_the_columns_used(spark, small):
    plan = plan_text(trip_reports.trip_geometry_report(spark, small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("trip_duration" not in s and "store_and_fwd_flag" not in s for s in schemas)


def test_group_statistics_are_broadcast_not_shuffled_against_trips(spark, small):
    plan = plan_text(trip_reports.join_group_stats_report(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
