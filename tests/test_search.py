"""Random search draws."""

from __future__ import annotations

from tripcast.plans.models import SEARCH_GRID, draw_grid_points


def test_draws_are_distinct_grid_points_and_reproducible():
    a = draw_grid_points(200, seed=9)
    assert a == draw_grid_points(200, seed=9)
    assert a != draw_grid_points(200, seed=10)
    keys = [tuple(p[k] for k in SEARCH_GRID) for p in a]
    assert len(set(keys)) == 200
    assert all(p[k] in SEARCH_GRID[k] for p in a for k in SEARCH_GRID)
    assert len(draw_grid_points(5625, seed=1)) == 5625
    assert draw_grid_points(30, seed=9) == a[:30]


def test_search_resumes_without_rerunning_finished_trials(spark, small):
    import os

    from tripcast.plans.models import hyperparameter_search
    from tripcast.plans.workspace import run_folder, tables_version

    seed = 77
    first = hyperparameter_search(spark, small, trials=1, seed=seed, parallelism=1).collect()
    folder = run_folder(spark, small, f"hyperparameter_search_seed{seed}/{tables_version(spark, small)}") + "/trials/trial_id=1"
    local = folder.replace("file:", "")
    stamps = {f: os.path.getmtime(os.path.join(local, f)) for f in os.listdir(local)}
    both = hyperparameter_search(spark, small, trials=2, seed=seed, parallelism=1).orderBy("trial_id").collect()
    assert [r.trial_id for r in both] == [1, 2]
    assert both[0] == first[0]
    assert {f: os.path.getmtime(os.path.join(local, f)) for f in os.listdir(local)} == stamps
    points = draw_grid_points(2, seed)
    for row, point in zip(both, points):
        assert all(row[k] == v for k, v in point.items())
        assert 1 <= row.best_round <= 2000 and row.valid_rmsle > 0


def test_ablation_leaves_out_the_features_asked_for(spark, small):
    from dataclasses import replace

    from tripcast.operators.model import NOTEBOOK_PARAMS
    from tripcast.plans.models import drop_one_ablation

    params = replace(NOTEBOOK_PARAMS, rounds=3, max_depth=6)
    names = ["distance_haversine", "pickup_hour", "vendor_id"]
    rows = drop_one_ablation(spark, small, names, params, parallelism=2).orderBy("rank").collect()
    assert sorted(r.dropped_feature for r in rows) == sorted(["none", *names])
    error = {r.dropped_feature: r.valid_rmsle for r in rows}
    assert all(r.delta == r.valid_rmsle - error["none"] for r in rows)
    assert [r.valid_rmsle for r in rows] == sorted(error.values(), reverse=True)
