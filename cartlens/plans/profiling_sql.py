"""DuckDB reference queries for the exact jobs in ``profiling``."""

from cartlens.plans.common_sql import PRICE_FENCES_CTE, RAW_FIELDS

FIRST_EVENTS = f"""
select (row_number() over (order by {RAW_FIELDS}))::int as position, *
from event_log qualify position <= 20
"""

RAW_LOG_PROFILE = " union all ".join(
    f"""select {position} as position, '{name}' as column_name, 'string' as data_type,
               count(*) as row_count, count(*) - count({name}) as null_count from event_log"""
    for position, name in enumerate(RAW_FIELDS.split(", "), start=1)
)

HISTORY_PROFILE = " union all ".join(
    [
        "select 'rows' as section, 'all' as item, count(*)::double as value from event_history",
        "select 'event_type', event_type, count(*) from event_history group by event_type",
        *[
            f"""select 'distinct', '{name}', count(*)
                from (select distinct {name} from event_history)"""
            for name in ("user_id", "user_session", "product_id", "brand", "category")
        ],
        *[
            f"""(select '{name}', {name}, count(*) from event_history group by {name}
                 order by count(*) desc, {name} nulls first limit 10)"""
            for name in ("category", "brand")
        ],
        *[
            f"""select '{name}', '{statistic}', {statistic}("{name}") from event_history
                where isfinite("{name}"::double)"""
            for name in ("price", "hour", "day", "month")
            for statistic in ("count", "mean", "stddev", "min", "max")
        ],
    ]
)

EVENT_CHARTS = f"""
with {PRICE_FENCES_CTE},
prices as (select price from event_history where isfinite(price)),
span as (
    select min(price) - if(min(price) = max(price), 0.5, 0) as lowest,
           (max(price) + if(min(price) = max(price), 0.5, 0) - lowest) / 10 as width
    from prices having count(*) > 0),
bins as (
    select bin::varchar as item, lowest + bin * width as low, lowest + (bin + 1) * width as high,
           (select count(*) from prices
            where least(floor((price - lowest) / width), 9) = bin)::double
               as "count"
    from (select *, unnest(range(10)) as bin from span)),
boxes as (
    select category as item, q1, median, q3,
           min(price) filter (price between low_fence and high_fence) as whisker_low,
           max(price) filter (price between low_fence and high_fence) as whisker_high,
           (count(*) filter (price not between low_fence and high_fence))::double as outliers
    from priced join fences using (category) group by all)
select 'price_hist' as chart, * from bins unpivot (value for measure in (low, high, "count"))
union all
select 'category_price', *
from boxes unpivot (value for measure in (q1, median, q3, whisker_low, whisker_high, outliers))
union all
select 'category_bar', category, 'count', count(*) from event_history
where category is not null group by category
union all
(select 'brand_bar', brand, 'count', count(*) from event_history where brand is not null
 group by brand order by count(*) desc, brand limit 5)
union all
(select 'product_bar', product_name, 'count', count(*) from event_history
 where product_name is not null group by product_name order by count(*) desc, product_name limit 5)
"""

FEATURE_DRIFT = " union all ".join(
    f"""
    select '{name}' as feature, coalesce(sum(earlier), 0)::bigint as history_rows,
           coalesce(sum(later), 0)::bigint as batch_rows,
           count(*) filter (earlier = 0) as unseen_values,
           coalesce(sum(later) filter (earlier = 0), 0)::bigint as unseen_rows,
           sum(abs(earlier / nullif(all_earlier, 0) - later / nullif(all_later, 0))) / 2 as distance
    from (select count(*) filter (not is_later) as earlier, count(*) filter (is_later) as later,
                 sum(earlier) over () as all_earlier, sum(later) over () as all_later
          from (select "{name}" as value, false as is_later from event_history
                union all select "{name}", true from event_batch)
          where value is not null group by value)"""
    for name in ("event_type", "brand", "category", "hour", "day")
)

BRAND_SPELLINGS = """
select *, first(brand) over alike as usual, first(events) over alike as usual_events
from (select brand, count(*) as events from event_history where brand is not null group by brand)
window alike as (partition by trim(lower(brand), ' ') order by events desc, brand)
qualify brand <> usual
"""
