"""Every report that plain SQL can state, against that SQL run by DuckDB.

Run on the small tables and on the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from tests.frames import assert_same, duck
from tripcast.plans import models, reports, routes, screening, trip_reports

CASES = {
    "profile_trips": (reports.profile_trips_report, reports.PROFILE_TRIPS_SQL),
    "column_completeness": (reports.column_completeness_report, reports.COLUMN_COMPLETENESS_SQL),
    "daily_trip_counts": (reports.daily_trip_counts_report, reports.DAILY_TRIP_COUNTS_SQL),
    "value_domain": (reports.value_domain_report, reports.VALUE_DOMAIN_SQL),
    "split_overlap": (reports.split_overlap_report, reports.SPLIT_OVERLAP_SQL),
    "trip_quality_report": (reports.trip_quality_report, reports.TRIP_QUALITY_REPORT_SQL),
    "duration_mismatches": (reports.duration_mismatches_report, reports.DURATION_MISMATCHES_SQL),
    "combine_splits": (reports.combine_splits_report, reports.COMBINE_SPLITS_SQL),
    "prepare_trips": (reports.prepare_trips_report, reports.PREPARE_TRIPS_SQL),
    "trial_summary": (reports.trial_summary_report, reports.TRIAL_SUMMARY_SQL),
    "validation_gap": (reports.validation_gap_report, reports.VALIDATION_GAP_SQL),
    "calendar_features": (trip_reports.calendar_features_report, trip_reports.CALENDAR_FEATURES_SQL),
    "nearest_pickup_hour": (trip_reports.nearest_pickup_hour_report, trip_reports.NEAREST_PICKUP_HOUR_SQL),
    "trip_geometry": (trip_reports.trip_geometry_report, trip_reports.TRIP_GEOMETRY_SQL),
    "grid_bins": (trip_reports.grid_bins_report, trip_reports.GRID_BINS_SQL),
    "trip_speeds": (trip_reports.trip_speeds_report, trip_reports.TRIP_SPEEDS_SQL),
    "stack_endpoints": (trip_reports.stack_endpoints_report, trip_reports.STACK_ENDPOINTS_SQL),
    "fit_rotation": (trip_reports.fit_rotation_report, trip_reports.FIT_ROTATION_SQL),
    "rotate_endpoints": (trip_reports.rotate_endpoints_report, trip_reports.ROTATE_ENDPOINTS_SQL),
    "trailing_trip_count": (trip_reports.trailing_trip_count_report, trip_reports.TRAILING_TRIP_COUNT_SQL),
    "spatial_coverage": (trip_reports.spatial_coverage_report, trip_reports.SPATIAL_COVERAGE_SQL),
    "speed_grid": (trip_reports.speed_grid_report, trip_reports.SPEED_GRID_SQL),
    "speed_by_time": (trip_reports.speed_by_time_report, trip_reports.SPEED_BY_TIME_SQL),
    "duration_histogram": (trip_reports.duration_histogram_report, trip_reports.DURATION_HISTOGRAM_SQL),
    "feature_drift": (trip_reports.feature_drift_report, trip_reports.FEATURE_DRIFT_SQL),
    "top_drift": (trip_reports.top_drift_report, trip_reports.TOP_DRIFT_SQL),
    "baseline_rmsle": (trip_reports.baseline_rmsle_report, trip_reports.BASELINE_RMSLE_SQL),
    "join_routes": (trip_reports.join_routes_report, trip_reports.JOIN_ROUTES_SQL),
    "route_step_features": (routes.route_step_features_report, routes.ROUTE_STEP_FEATURES_SQL),
    "route_time_error": (routes.route_time_error_report, routes.ROUTE_TIME_ERROR_SQL),
    "screen_trips": (screening.screen_trips_report, screening.SCREEN_TRIPS_SQL),
    "holdout_split": (models.holdout_split_report, models.HOLDOUT_SPLIT_SQL),
}

# Rotation axes come from an eigen-decomposition in each engine; loadings
# agree to rounding only.
TOLERANCE = {"fit_rotation": 1e-7, "rotate_endpoints": 1e-7}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    actual = fn(spark, tables).toPandas()
    expected = duck(tables).execute(sql).df()
    tol = TOLERANCE.get(name, 1e-9)
    assert_same(actual, expected, rtol=tol, atol=tol)
