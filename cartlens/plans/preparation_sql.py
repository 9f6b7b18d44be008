"""DuckDB SQL reference queries for the jobs in ``preparation``."""

from cartlens.plans.common_sql import (
    IS_COMPLETE,
    ITEMSET_REPORT_COLUMNS,
    RAW_FIELDS,
    DEDUPLICATED_LOG_CTE,
    PARSED_LOG_CTE,
    basket_members_cte,
    frequent_itemsets_cte,
)

RAW_LOG_ITEMSETS = f"""
with recursive {PARSED_LOG_CTE},
{basket_members_cte("levels[2]", f"event_type = 'purchase' and {IS_COMPLETE}", "log")},
{frequent_itemsets_cte("0.01")}
select {ITEMSET_REPORT_COLUMNS} from itemsets
"""

PREPARED_HISTORY = "select * from event_history"

INVALID_EVENTS = f"""
with {PARSED_LOG_CTE}
select {RAW_FIELDS},
       concat_ws(',',
                 case when not ({IS_COMPLETE}) then 'null_field' end,
                 case when event_time is not null and clock is null then 'bad_time' end,
                 case when price is not null and amount is null then 'bad_price' end,
                 case when event_type not in ('view', 'cart', 'purchase') then 'other_type' end,
                 case when len(levels) = 1 then 'short_path' end) as reasons,
       count(*) as copies
from log where reasons <> '' group by all
"""

EVENT_DUPLICATE_COUNTS = "select *, count(*) as copies from event_log group by all"

CLEANING_STEPS = f"""
with {DEDUPLICATED_LOG_CTE},
passed as (
    select event_type, 0 as step_no from event_log
    union all select event_type, 1 from log
    union all select event_type, 2 from log where {IS_COMPLETE}
    union all select event_type, 3 from log
              where {IS_COMPLETE} and clock is not null and amount is not null)
select steps.step_no, step, event_type,
       count(*) filter (passed.step_no = steps.step_no - 1) as rows_before,
       count(*) filter (passed.step_no = steps.step_no) as rows_after,
       rows_before - rows_after as removed
from (values (1, 'duplicates'), (2, 'nulls'), (3, 'unreadable')) steps(step_no, step)
join passed on passed.step_no <= steps.step_no
group by steps.step_no, step, event_type
"""

CATEGORY_PATH_LEVELS = f"""
with {PARSED_LOG_CTE}
select category_code, levels[1] as category, levels[2] as product_name, len(levels)::int as depth,
       count(*) as events
from log where category_code is not null group by all
"""

VIEW_SAMPLE = """
select * from event_log
where event_type <> 'view'
   or event_type = 'view'
  and ('0x' || md5(concat_ws('|', '42', event_time, product_id, user_id,
                             user_session))[1:8])::bigint
      % 1000 < 200
"""

_ATTRIBUTES = ("category_id", "category_code", "brand")
_JOIN_MODE_VALUES = " ".join(
    f"""left join (select product_id, {name} as usual_{name} from event_log
                   where {name} is not null group by product_id, {name}
                   qualify row_number() over (partition by product_id
                                              order by count(*) desc, {name}) = 1)
        using (product_id)""" for name in _ATTRIBUTES
)
_IMPUTED_VALUES = ", ".join(
    f"coalesce({name}, usual_{name}) as {name}" for name in _ATTRIBUTES
)
_IMPUTED_COLUMN_NAMES = ", ".join(
    f"if({name} is null and usual_{name} is not null, '{name}', null)"
    for name in _ATTRIBUTES
)

IMPUTED_EVENTS = f"""
select {RAW_FIELDS}, filled
from (select * replace ({_IMPUTED_VALUES}), concat_ws(',', {_IMPUTED_COLUMN_NAMES}) as filled
      from event_log {_JOIN_MODE_VALUES})
where filled <> '' and {IS_COMPLETE}
"""
