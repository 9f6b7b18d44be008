"""DuckDB reference queries for the exact jobs in ``shop``."""

from cartlens.plans.common_sql import (
    PRICE_FENCES_CTE,
    DEDUPLICATED_LOG_CTE,
    PARSED_LOG_CTE,
)

_TYPE_COUNTS = """count(*) filter (event_type = 'view') as views,
       count(*) filter (event_type = 'cart') as carts,
       count(*) filter (event_type = 'purchase') as purchases"""

SESSION_SUMMARY = f"""
with {DEDUPLICATED_LOG_CTE}
select user_session, min(clock) as started_at, max(clock) as ended_at, count(*) as events,
       {_TYPE_COUNTS}, count(distinct product_id) as products,
       coalesce(sum(amount) filter (event_type = 'purchase'), 0) as revenue
from log where user_session is not null group by user_session
"""

VISITS = f"""
with {DEDUPLICATED_LOG_CTE},
gaps as (select *, epoch(clock - lag(clock) over (partition by user_id order by clock)) as silence
         from log where user_id is not null and clock is not null),
numbered as (
    select *, 1 + count(*) filter (silence >= 1800) over (partition by user_id order by clock)
              as visit_no
    from gaps)
select user_id, visit_no, min(clock) as started_at, max(clock) as ended_at, count(*) as events,
       count(*) filter (event_type = 'purchase') as purchases
from numbered group by user_id, visit_no
"""

CONVERSION_FUNNEL = f"""
with {PARSED_LOG_CTE},
steps as (select user_session, levels[1] as category, event_type, clock from log
          where user_session is not null and clock is not null),
views as (select *, min(clock) filter (event_type = 'view')
                        over (partition by user_session, category) as viewed_at from steps),
carts as (select *, min(clock) filter (event_type = 'cart' and clock >= viewed_at)
                        over (partition by user_session, category) as carted_at from views)
select category, count(distinct user_session) as viewed,
       count(distinct user_session) filter (carted_at is not null) as carted,
       count(distinct user_session) filter (event_type = 'purchase' and clock >= carted_at)
           as purchased,
       carted / viewed as cart_rate, purchased / nullif(carted, 0) as purchase_rate
from carts where viewed_at is not null group by category
"""

CART_ABANDONMENT = """
with carted as (
    select user_session, product_id, brand,
           coalesce(max(price) filter (isfinite(price)), 0) as worth
    from event_history
    where event_type = 'cart' and user_session is not null and product_id is not null
      and brand is not null
    group by all),
judged as (
    select *, not exists (select 1 from event_history bought
                          where event_type = 'purchase' and bought.product_id = carted.product_id
                            and bought.user_session = carted.user_session) as is_abandoned
    from carted)
select brand, count(*) as cart_items, count(*) filter (is_abandoned) as abandoned,
       abandoned / cart_items as abandon_rate,
       coalesce(sum(worth) filter (is_abandoned), 0) as abandoned_value
from judged group by brand
"""

WEEKDAY_HOUR_ACTIVITY = f"""
with {DEDUPLICATED_LOG_CTE},
week as (select (range // 24 + 1)::int as "day", (range % 24)::int as "hour" from range(168))
select "day", "hour", count(clock) as events, {_TYPE_COUNTS}
from week left join log on dayofweek(clock) + 1 = "day" and hour(clock) = "hour"
group by "day", "hour"
"""

COHORT_RETENTION = """
with purchases as (
    select user_id, "year"::bigint * 12 + "month" - 1 as period,
           min(period) over (partition by user_id) as cohort
    from event_history
    where event_type = 'purchase' and user_id is not null and "year" is not null
      and "month" between 1 and 12),
sizes as (select cohort, count(distinct user_id) as cohort_size from purchases group by cohort)
select floor(cohort / 12)::int as cohort_year, (cohort - 12 * cohort_year + 1)::int as cohort_month,
       (period - cohort)::int as months_since, count(distinct user_id) as buyers, cohort_size,
       buyers / cohort_size as retention
from purchases join sizes using (cohort) group by cohort, period, cohort_size
"""

REVENUE_ROLLUP = """
select (3 - grouping("year") - grouping("month") - grouping(category))::int as level,
       "year", "month", category, count(*) as purchases, sum(price) as revenue,
       count(distinct user_id) as buyers, count(distinct user_session) as sessions
from event_history
where event_type = 'purchase' and isfinite(price) and "year" is not null and "month" is not null
  and category is not null
group by rollup ("year", "month", category) having count(*) > 0
"""

TOP_BRANDS = """
select category,
       (row_number() over (partition by category order by count(*) desc, brand))::int as position,
       brand, count(*) as events, count(*) / sum(count(*)) over (partition by category) as share,
       avg(price) filter (isfinite(price)) as mean_price
from event_history where category is not null and brand is not null
group by category, brand qualify position <= 5
"""

PRICE_OUTLIERS = f"""
with {PRICE_FENCES_CTE}
select category, product_id, price,
       case when price <= 0 then 'not_positive' when price < low_fence then 'low'
            when price > high_fence then 'high' end as reason,
       count(*) as events, q1, q3
from priced join fences using (category) where reason is not null group by all
"""

PRICE_TRENDS = """
select category, count(*) as n, avg(price) as mean_price,
       case when min(x) = max(x) or min(price) = max(price) then 0
            else covar_pop(x, price) / var_pop(x) / (1 + 0.1 / stddev_pop(price)) end as slope
from (select *, 12 * "year"::bigint + "month" as x from event_history)
where isfinite(price) and category is not null and x is not null group by category
"""

PRICE_PERIODS = f"""
with {PARSED_LOG_CTE},
changes as (
    select product_id, clock as valid_from, max(amount) as highest from log
    where product_id is not null and clock is not null and amount is not null
    group by product_id, clock
    qualify highest is distinct from lag(highest) over (partition by product_id order by clock))
select product_id, valid_from,
       lead(valid_from) over (partition by product_id order by valid_from) as valid_to,
       highest as price
from changes
"""

BUYER_SCORES = f"""
with {DEDUPLICATED_LOG_CTE},
buyers as (
    select user_id, max(clock)::date as last_date, count(distinct user_session) as orders,
           case when count(try_cast(price as decimal(38, 18))) = count(*)
                then sum(try_cast(price as decimal(38, 18))) end as exact,
           coalesce(exact::varchar::double, sum(amount)) as spend
    from log
    where event_type = 'purchase' and user_id is not null and user_session is not null
      and clock is not null and amount is not null
    group by user_id)
select user_id, (max(last_date) over () - last_date)::int as recency_days, orders, spend,
       (1 + 5 * (rank() over (order by last_date) - 1) // count(*) over ())::int as recency_score,
       (1 + 5 * (rank() over (order by orders) - 1) // count(*) over ())::int as frequency_score,
       (1 + 5 * (rank() over (order by spend, exact) - 1) // count(*) over ())::int as spend_score
from buyers
"""
