"""DuckDB SQL reference queries for the feature engineering jobs in ``modelling``."""

from cartlens.plans.common_sql import (
    IS_COMPLETE,
    DEDUPLICATED_LOG_CTE,
    HAS_VALID_FEATURES,
)

LABEL_INDEXES = f"""
select column_name, value, count(*) as frequency,
       (row_number() over (partition by column_name order by count(*) desc, value) - 1)::int
           as label_index
from (select unnest(['brand', 'category', 'event_type']) as column_name,
             unnest([brand, category, event_type]) as value
      from event_history where {HAS_VALID_FEATURES})
group by column_name, value
"""

ENCODED_FEATURES = f"""
with fitted as (select * from event_history where {HAS_VALID_FEATURES}),
slots as (
    select column_name, value,
           (row_number() over (order by column_name, label_index) - 1)::int as slot,
           coalesce(1 / nullif(sqrt(frequency * (n - frequency) / nullif(n * (n - 1), 0)), 0), 0)
               as scaled
    from (select *, (select count(*) from fitted) as n from ({LABEL_INDEXES}))
    where column_name <> 'event_type')
select brand, category, "hour", "day", "month",
       (select count(*) + 3 from slots)::int as vector_size,
       b.slot as brand_slot, b.scaled as brand_value,
       c.slot as category_slot, c.scaled as category_value,
       coalesce("hour" / (select nullif(stddev("hour"), 0) from fitted), 0) as hour_value,
       coalesce("day" / (select nullif(stddev("day"), 0) from fitted), 0) as day_value,
       coalesce("month" / (select nullif(stddev("month"), 0) from fitted), 0) as month_value
from event_batch
left join (select * from slots where column_name = 'brand') b on b.value = brand
left join (select * from slots where column_name = 'category') c on c.value = category
where {HAS_VALID_FEATURES}
"""

# Features and label per cart event in ``predict_cart_conversion``, before splitting and fitting.
CART_OUTCOMES = f"""
with {DEDUPLICATED_LOG_CTE},
used as (select * from log where {IS_COMPLETE} and clock is not null)
select user_id, user_session, product_id, brand, clock as carted_at,
       (select count(*) from used where event_type = 'view' and user_id = cart.user_id
                                    and product_id = cart.product_id and clock < cart.clock)
       as product_views,
       (select count(*) from used where event_type = 'cart' and user_id = cart.user_id
                                    and product_id = cart.product_id and clock < cart.clock)
       as product_carts,
       (select count(*) from used where event_type = 'purchase' and user_id = cart.user_id
                                    and clock < cart.clock) as user_purchases,
       (exists (select 1 from used
                where event_type = 'purchase' and user_session = cart.user_session
                  and product_id = cart.product_id
                  and clock between cart.clock and cart.clock + interval 1 hour))::int as label
from used cart where event_type = 'cart'
"""
