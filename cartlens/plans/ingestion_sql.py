"""DuckDB SQL reference queries for the jobs in ``ingestion``."""

from cartlens.plans.common_sql import FEED_RECORDS_CTE, RAW_FIELDS, PARSED_COLUMNS

DELIVERED_RECORDS = (
    f"with {FEED_RECORDS_CTE} select file_name, line_no, {RAW_FIELDS} from feed_records"
)

FIRST_DELIVERIES = f"""
with {FEED_RECORDS_CTE}
select file_name, line_no, make_timestamp(epoch_us(received_at))::date as load_date, {RAW_FIELDS}
from feed_records
qualify row_number() over (partition by {RAW_FIELDS} order by received_at, file_name, line_no) = 1
"""

MERGED_MONTHS = f"""
with {FEED_RECORDS_CTE},
sources as (
    select {RAW_FIELDS}, bool_or(in_log) as in_log, bool_or(not in_log) as in_feed
    from (select *, true as in_log from event_log
          union all select {RAW_FIELDS}, false from feed_records)
    group by all)
select coalesce(strftime(clock, '%Y-%m'), 'unknown') as event_month,
       count(*) filter (in_log) as rows_before, count(*) filter (in_feed) as offered,
       count(*) filter (not in_log) as inserted, count(*) as rows_after
from (select *, {PARSED_COLUMNS} from sources) group by all
"""

PRODUCT_CATALOG = f"""
with {FEED_RECORDS_CTE},
seen as (select *, {PARSED_COLUMNS}
         from (select * from event_log union all select {RAW_FIELDS} from feed_records))
select product_id, brand, category_code, amount as price,
       min(clock) over (partition by product_id) as first_seen, clock as last_seen
from seen
where product_id is not null and brand is not null and category_code is not null
  and clock is not null and amount is not null
qualify row_number() over (partition by product_id
                           order by clock desc, amount desc, brand desc, category_code desc) = 1
"""
