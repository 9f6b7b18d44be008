"""DuckDB reference queries for the exact jobs in ``streams``, once all input is processed."""

from cartlens.plans.common_sql import (
    IS_COMPLETE,
    FEED_RECORDS_CTE,
    DEDUPLICATED_LOG_CTE,
    PARSED_LOG_CTE,
    PARSED_COLUMNS,
    basket_members_cte,
)
from cartlens.plans.mining_sql import WITH_PRODUCT_RULES

CLEAN_EVENTS = f"""
with {DEDUPLICATED_LOG_CTE}
select event_type, product_id, brand, amount as price, user_id, user_session,
       levels[2] as product_name, levels[1] as category, hour(clock)::int as "hour",
       (dayofweek(clock) + 1)::int as "day", month(clock)::int as "month",
       year(clock)::int as "year"
from log where {IS_COMPLETE}
"""

FEED_AUDIT = f"""
with {FEED_RECORDS_CTE}
select file_name, count(*) as line_count, count(*) filter (status = 'skipped') as skipped,
       count(*) filter (status = 'record') as records,
       count(*) filter (status = 'malformed') as malformed,
       count(*) filter (status = 'record' and not ({IS_COMPLETE})) as incomplete,
       count(*) filter (epoch_us(received_at) > epoch_us(clock + interval 48 hour)) as late
from checked_lines
left join (select *, {PARSED_COLUMNS} from feed_records) using (received_at, file_name, line_no)
group by file_name
"""

HOURLY_ACTIVITY = f"""
with {DEDUPLICATED_LOG_CTE}
select date_trunc('hour', clock) as hour_start, event_type, count(*) as events,
       coalesce(sum(amount), 0) as price_total
from log where clock is not null group by all
"""

ABANDONED_CARTS = f"""
with {PARSED_LOG_CTE}
select distinct user_session, product_id, clock as carted_at from log cart
where event_type = 'cart' and user_session is not null and product_id is not null
  and clock is not null
  and not exists (select 1 from log bought
                  where bought.event_type = 'purchase' and bought.user_session = cart.user_session
                    and bought.product_id = cart.product_id
                    and bought.clock between cart.clock and cart.clock + interval 1 hour)
"""

RAW_LOG_BASKETS = f"""
with {PARSED_LOG_CTE}, {basket_members_cte("levels[2]", f"event_type = 'purchase' and {IS_COMPLETE}", "log")}
select user_session, list(item order by item) as items, count(*)::int as basket_size
from members group by user_session
"""

PAIR_RULES = f"""
{WITH_PRODUCT_RULES}
select antecedent_str as antecedent, consequent, freq, support, confidence, lift
from rules where len(items) = 2
"""

DAILY_MODEL_ERRORS = """
select model_name, make_timestamp(epoch_us(scored_at))::date as score_date, category,
       count(*) as scored, count(residual) as evaluated, avg(abs(residual)) as mae,
       sqrt(avg(residual ^ 2)) as rmse
from (select *, case when isfinite(label) and isfinite(prediction) then label - prediction end
                as residual
      from price_scores)
group by all
"""
