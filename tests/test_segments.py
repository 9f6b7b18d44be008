"""Test that shopper segments form a converged k-means solution."""

import numpy as np
import pandas as pd
import pytest

from cartlens.models.convergence import ConvergenceWarning
from cartlens.plans import shop
from tests.helpers import assert_rows_equal, collect_rows
from tests.shop_data import make_prepared_event, write_tables

COUNT_COLUMNS = ["views", "carts", "purchases"]


def test_shoppers_are_assigned_to_nearest_centroid(spark, any_dir, settings):
    result_df = shop.segment_shoppers(spark, any_dir)
    shoppers = result_df.toPandas().set_index("user_id").sort_index()
    events = pd.read_parquet(f"{any_dir}/event_history.parquet")
    counts = pd.crosstab(events.user_id, events.event_type.fillna("none"))
    assert (
        shoppers[COUNT_COLUMNS].to_numpy()
        == counts[["view", "cart", "purchase"]].to_numpy()
    ).all()

    features = np.log1p(shoppers[COUNT_COLUMNS])
    centroids = features.groupby(shoppers.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (distances.argmin(axis=1) == shoppers.segment).mean() >= 0.99

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(shop.segment_shoppers(spark, any_dir), collect_rows(result_df))


def test_fewer_points_than_clusters_gives_one_segment_per_point(spark, tmp_path):
    history = [
        make_prepared_event(user_id=str(user))
        for user in range(1, 4)
        for _ in range(user)
    ]
    result_df = shop.segment_shoppers(
        spark, write_tables(tmp_path, event_history=history)
    )
    assert_rows_equal(
        result_df, [("1", 0, 0, 1, 0), ("2", 0, 0, 2, 1), ("3", 0, 0, 3, 2)]
    )


def test_warns_when_max_iterations_reached(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("cartlens.models.segments.MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning, match="k-means"):
        shop.segment_shoppers(spark, awkward_dir)
