"""Streaming jobs for model scoring, online learning and monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.parsing import utc_date
from cartlens.models.examples import label_events
from cartlens.models.linear import LinearModel
from cartlens.models.online import update_model_state, init_model_state, state_schema
from cartlens.models.purchase import (
    PURCHASE_COLUMNS,
    fit_purchase_model,
    predict_purchase,
    purchase_examples,
)
from cartlens.operators.evaluation import residual
from cartlens.sources.batch_tables import AppendTable
from cartlens.streaming.runner import (
    StreamingTable,
    StreamTarget,
    start_append_stream,
    start_foreach_batch,
    start_upsert_stream,
)
from cartlens.workspace import materialize

_SCORES_SCHEMA = (
    "model_version long, user_session string, product_id string, brand string, category string, "
    "price double, hour int, day int, month int, label int, margin double, probability double, "
    "prediction int"
)


def _score_events(model: LinearModel, events: DataFrame) -> DataFrame:
    examples = label_events(events).select(
        "user_session", "product_id", *PURCHASE_COLUMNS
    )
    return predict_purchase(model, examples)


def start_purchase_scores_stream(
    events: DataFrame, model_path: str, target: StreamTarget
) -> StreamingTable:
    """Score cart and purchase events with a saved model and append to ``purchase_scores``."""
    model = LinearModel.load(events.sparkSession, model_path)
    return start_append_stream(
        _score_events(model, events).drop("margin"), target, "purchase_scores"
    )


def start_online_learning_stream(
    events: DataFrame, history: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Score each micro-batch with the latest model, then train the model on that batch.

    Version 0 is fitted on ``history``, unless the target directory already has a model. Batch n is
    scored by version n, which was not trained on it, and produces version n + 1. Versions are
    written to ``purchase_model`` and scores, with their ``model_version``, to ``purchase_scores``.
    """
    spark = events.sparkSession
    model_table = AppendTable(spark, f"{target.folder}/purchase_model", state_schema())
    if not model_table.holds(0):
        examples = materialize(purchase_examples(history))
        model_table.replace(0, init_model_state(fit_purchase_model(examples), examples))

    scores_table = AppendTable(
        spark, f"{target.folder}/purchase_scores", StructType.fromDDL(_SCORES_SCHEMA)
    )

    def score_and_train(batch_df: DataFrame, batch_id: int) -> None:
        state = model_table.read_batch(batch_id)
        scored = _score_events(LinearModel(state), batch_df)
        scores_table.append(
            batch_id, scored.withColumn("model_version", F.lit(batch_id).cast("long"))
        )
        model_table.replace(
            batch_id + 1, update_model_state(state, scores_table.read_batch(batch_id))
        )

    return StreamingTable(
        start_foreach_batch(events, target, score_and_train), scores_table.read
    )


def start_daily_errors_stream(
    scores: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Maintain each price model's MAE and RMSE per UTC day and category in ``daily_errors``."""
    keys = ["model_name", "score_date", "category"]
    error_metrics = (
        scores.withColumns(
            {"score_date": utc_date(F.col("scored_at")), "residual": residual()}
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored"),
            F.count("residual").alias("evaluated"),
            F.avg(F.abs("residual")).alias("mae"),
            F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        )
    )
    return start_upsert_stream(error_metrics, keys, target, "daily_errors")
