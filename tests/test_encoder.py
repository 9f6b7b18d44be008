"""Test that the table-based encoder produces the same vectors as an MLlib feature pipeline."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from cartlens.models.examples import PRICE_NUMERIC_FEATURES, filter_valid_events
from cartlens.plans import modelling
from cartlens.sources.tables import EVENT_HISTORY
from tests.helpers import assert_rows_equal
from tests.shop_data import make_prepared_event, write_tables


def test_stored_vectors_match_mllib_pipeline(spark, small_dir, tmp_path):
    stages = [
        # Prefix the values because MLlib's encoder rejects empty strings.
        SQLTransformer(
            statement="select *, '=' || brand as x, '=' || category as y from __THIS__"
        ),
        StringIndexer(
            inputCols=["x", "y"], outputCols=["b", "c"], handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=["b", "c"], outputCols=["brands", "categories"]),
        VectorAssembler(
            inputCols=["brands", "categories", *PRICE_NUMERIC_FEATURES], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="expected"),
    ]
    mllib_model = Pipeline(stages=stages).fit(
        filter_valid_events(EVENT_HISTORY.read(spark, small_dir))
    )
    modelling.encode_features(spark, small_dir, str(tmp_path))
    rows = mllib_model.transform(
        spark.read.parquet(str(tmp_path / "features"))
    ).collect()
    assert any(row.brand_slot is None for row in rows)
    for row in rows:
        np.testing.assert_allclose(row.features.toArray(), row.expected.toArray())


def test_encodes_constant_features_as_zero_and_unseen_values_as_null(spark, tmp_path):
    batch = [make_prepared_event(brand="new", hour=5)]
    data_dir = write_tables(
        tmp_path, event_history=[make_prepared_event()], event_batch=batch
    )
    assert_rows_equal(
        modelling.encode_features(spark, data_dir),
        [("new", "home", 5, 1, 3, 5, None, None, 1, 0.0, 0.0, 0.0, 0.0)],
    )
