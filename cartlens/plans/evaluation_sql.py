"""DuckDB SQL reference queries for the exact jobs in ``evaluation``."""

_RESIDUALS_CTE = """
errors as (select *, label - prediction as residual from price_scores
           where isfinite(label) and isfinite(prediction))"""

# Parquet statistics exclude NaN, so DuckDB may skip the range filter; check for NaN explicitly.
_VALID_SCORES_CTE = """
chances as (select * from purchase_scores
            where label in (0, 1) and isfinite(probability) and probability between 0 and 1)"""

REGRESSION_METRICS = f"""
with {_RESIDUALS_CTE}
select model_name, count(*) as n, sqrt(avg(residual ^ 2)) as rmse, avg(abs(residual)) as mae,
       case when min(label) < max(label) then 1 - avg(residual ^ 2) / var_pop(label) end as r2
from errors group by model_name
"""

RESIDUAL_HISTOGRAM = f"""
with {_RESIDUALS_CTE},
spans as (
    select model_name, min(residual) - if(min(residual) = max(residual), 0.5, 0) as lowest,
           (max(residual) + if(min(residual) = max(residual), 0.5, 0) - lowest) / 60 as width
    from errors group by model_name),
counts as (
    select model_name, least(floor((residual - lowest) / width), 59)::int as bin, count(*) as n
    from errors join spans using (model_name) group by all)
select model_name, bin, lowest + bin * width as bin_low, lowest + (bin + 1) * width as bin_high,
       coalesce(n, 0) as n
from (select *, unnest(range(60))::int as bin from spans) left join counts using (model_name, bin)
"""

CLASSIFICATION_METRICS = f"""
with {_VALID_SCORES_CTE},
decided as (
    select *, count(*) over (partition by model_name, label) as labelled,
           count(*) over (partition by model_name, prediction) as called,
           rank() over (partition by model_name order by probability)
               + (count(*) over (partition by model_name, probability) - 1) / 2 as mid_rank
    from chances where prediction in (0, 1))
select model_name, count(*) as n, avg((label = prediction)::int) as accuracy,
       avg(if(label = prediction, labelled / called, 0)) as weighted_precision,
       avg((label = prediction)::int) as weighted_recall,
       avg(if(label = prediction, 2 * labelled / (labelled + called), 0)) as weighted_f1,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) as auc
from decided group by model_name
"""

CONFUSION_MATRIX = """
with decided as (select * from purchase_scores where label in (0, 1) and prediction in (0, 1)),
cells as (select model_name, unnest([0, 0, 1, 1]) as label, unnest([0, 1, 0, 1]) as prediction
          from (select distinct model_name from decided))
select model_name, label, prediction, count(score_id) as n
from cells left join decided using (model_name, label, prediction) group by all
"""

ROC_CURVE = f"""
with {_VALID_SCORES_CTE},
models as (select model_name, sum(label) as positives, sum(1 - label) as negatives
           from chances group by model_name having positives > 0 and negatives > 0)
select distinct model_name, probability as threshold,
       sum(1 - label) over at_or_above / negatives as fpr,
       sum(label) over at_or_above / positives as tpr
from chances join models using (model_name)
window at_or_above as (partition by model_name order by probability desc)
union all select model_name, null, 0, 0 from models
"""

AUC_INTERVALS = f"""
with {_VALID_SCORES_CTE},
placed as (
    select model_name, label,
           (rank() over (partition by model_name order by probability)
            + count(*) over (partition by model_name, probability) / 2
            - rank() over (partition by model_name, label order by probability)
            - count(*) over (partition by model_name, label, probability) / 2)
           / nullif(count(*) over (partition by model_name)
                    - count(*) over (partition by model_name, label), 0) as others_below
    from chances),
areas as (
    select model_name, count(*) filter (label = 1) as positives,
           count(*) filter (label = 0) as negatives, avg(others_below) filter (label = 1) as auc,
           sqrt(var_samp(others_below) filter (label = 1) / positives
                + var_samp(others_below) filter (label = 0) / negatives) as standard_error
    from placed group by model_name)
select * exclude (reach), if(auc < reach, 0, auc - reach) as auc_low,
       if(auc + reach > 1, 1, auc + reach) as auc_high
from (select *, 1.959963984540054 * standard_error as reach from areas)
"""

CUMULATIVE_GAINS = f"""
with {_VALID_SCORES_CTE},
queue as (
    select model_name, avg(label) over (partition by model_name, probability) as expected,
           row_number() over (partition by model_name order by probability desc) as place,
           count(*) over (partition by model_name) as n
    from chances)
select model_name, "percent",
       sum(expected * greatest(least(n * "percent" / 100 - place + 1, 1), 0)) as purchases,
       purchases / nullif(sum(expected), 0) as gain, gain * 100 / "percent" as lift
from (select *, unnest(range(10, 101, 10))::int as "percent" from queue)
group by model_name, "percent"
"""

THRESHOLD_SWEEP = f"""
with {_VALID_SCORES_CTE},
calls as (select *, probability > "percent" / 100 as called
          from (select *, unnest(range(101))::int as "percent" from chances))
select model_name, "percent",
       count(*) filter (called and label = 1) as tp, count(*) filter (called and label = 0) as fp,
       count(*) filter (not called and label = 1) as fn,
       count(*) filter (not called and label = 0) as tn,
       tp / nullif(tp + fp, 0) as purchase_precision, tp / nullif(tp + fn, 0) as purchase_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) as purchase_f1
from calls group by model_name, "percent"
"""

PROBABILITY_CALIBRATION = f"""
with {_VALID_SCORES_CTE}
select model_name, least(floor(probability * 10), 9)::int as bin, count(*) as n,
       avg(probability) as mean_probability, avg(label) as purchase_rate,
       avg((probability - label) ^ 2) as brier
from chances group by all
"""
