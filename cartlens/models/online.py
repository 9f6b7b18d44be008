"""Incremental updates of the purchase model, one batch at a time, without reprocessing history.

Each weight is stored with its ``evidence``: the accumulated curvature of the loss. A batch updates
a weight by its gradient divided by that evidence, so frequent brands change little and new ones
are learnt quickly. Evidence decays exponentially, which lets the model track gradual drift.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.models.examples import (
    EVENT_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    PENALTY,
)
from cartlens.models.linear import (
    INTERCEPT,
    MOMENTS,
    LinearModel,
    Measure,
    measure_features,
)
from cartlens.models.purchase import predict_purchase
from cartlens.operators.joins import join_group_aggregates
from cartlens.operators.sampling import ensure_weighted
from cartlens.workspace import materialize

# Fraction of a weight's evidence retained from one batch to the next.
DECAY_FACTOR = 0.9

_TERM_KEYS = ["feature", "value"]
# All terms of an example are updated simultaneously, so each step is damped by the term count.
_TERMS_PER_EXAMPLE = len(CATEGORICAL_FEATURES) + len(EVENT_NUMERIC_FEATURES) + 1
# Single-class training data gives an infinite intercept, which no gradient step could change.
_MAX_START_LOG_ODDS = 3.0


def state_schema() -> StructType:
    """Return the schema of the online model state."""
    return StructType.fromDDL(f"{LinearModel.SCHEMA}, evidence double")


def _loss_terms(scores: DataFrame) -> DataFrame:
    """Compute each term's log-loss gradient and an upper bound on the objective's curvature."""
    gradient = Measure(
        lambda x: F.col("copies") * x * (F.col("probability") - F.col("label"))
    )
    examples = ensure_weighted(scores).withColumn(INTERCEPT, F.lit(1))
    stats = materialize(
        measure_features(
            examples,
            (*EVENT_NUMERIC_FEATURES, INTERCEPT),
            MOMENTS | {"slope": gradient},
        )
    )
    row_count = stats.filter(F.col("feature") == INTERCEPT).select(
        F.col("total").alias("rows")
    )
    sum_sq_deviations = F.greatest(
        F.col("squares") - F.col("total") ** 2 / F.col("rows"), F.lit(0.0)
    )
    return join_group_aggregates(stats, row_count, []).select(
        *_TERM_KEYS,
        "slope",
        F.sqrt(sum_sq_deviations / F.col("rows")).alias("batch_deviation"),
        (PENALTY * sum_sq_deviations).alias("ridge"),
        (F.col("squares") / 4 + PENALTY * sum_sq_deviations).alias("curvature"),
    )


def init_model_state(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Build the initial state: the model's table plus evidence from its weighted training data."""
    terms = _loss_terms(predict_purchase(model, examples))
    evidence = terms.select(*_TERM_KEYS, F.col("curvature").alias("evidence"))
    weight = F.get("weights", 0)
    finite_fallback = F.when(
        F.abs(weight) == float("inf"), F.signum(weight) * _MAX_START_LOG_ODDS
    )
    return (
        model.table.join(evidence, _TERM_KEYS, "left")
        .fillna(0.0, "evidence")
        .withColumn("weights", F.array(F.coalesce(finite_fallback, weight)))
    )


def update_model_state(
    state: DataFrame, scores: DataFrame, decay_factor: float = DECAY_FACTOR
) -> DataFrame:
    """Apply one gradient step from a batch scored with ``state``, adding rows for new brands."""
    weight = F.zeroifnull(F.get("weights", 0))
    decayed_evidence = decay_factor * F.zeroifnull("evidence")
    curvature = F.zeroifnull("curvature")
    gradient = F.col("slope") + F.col("ridge") * weight
    step = F.try_divide(gradient, decayed_evidence + _TERMS_PER_EXAMPLE * curvature)
    return state.join(_loss_terms(scores), _TERM_KEYS, "full").select(
        *_TERM_KEYS,
        F.coalesce("deviation", "batch_deviation").alias("deviation"),
        F.array(weight - F.zeroifnull(step)).alias("weights"),
        (decayed_evidence + curvature).alias("evidence"),
    )
