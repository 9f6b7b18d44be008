"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

RAW_FIELDS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, "
    "user_session"
)
IS_COMPLETE = " and ".join(f"{name} is not null" for name in RAW_FIELDS.split(", "))

# Columns parsed from a raw event: UTC timestamp, price and category path levels.
PARSED_COLUMNS = r"""
    case when regexp_full_match(event_time,
                                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?')
              and event_time not like '0000%'
         then try_strptime(event_time[1:19], '%Y-%m-%d %H:%M:%S') end as clock,
    case when regexp_full_match(price, '-?\d+(\.\d+)?')
         then try_cast(price as double) end as amount,
    string_split(trim(lower(category_code), ' '), '.') as levels"""

PARSED_LOG_CTE = f"log as (select *, {PARSED_COLUMNS} from event_log)"
DEDUPLICATED_LOG_CTE = (
    f"log as (select *, {PARSED_COLUMNS} from (select distinct * from event_log))"
)

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD = "^" + ",".join([_CSV_FIELD] * 9) + "$"
_CSV_VALUES = ", ".join(
    f"""nullif(case when f.{name} like '"%' then replace(f.{name}[2:-2], '""', '"')
                    else f.{name} end, '') as {name}"""
    for name in RAW_FIELDS.split(", ")
)

FEED_RECORDS_CTE = f"""
checked_lines as (
    select *, case when line_text in ('', '{RAW_FIELDS.replace(" ", "")}') then 'skipped'
                   when regexp_matches(line_text, '{_CSV_RECORD}') then 'record'
                   else 'malformed' end as status
    from feed_lines),
feed_records as (
    select received_at, file_name, line_no, {_CSV_VALUES}
    from (select *, regexp_extract(line_text, '{_CSV_RECORD}', {RAW_FIELDS.split(", ")}) as f
          from checked_lines where status = 'record'))"""

HAS_VALID_FEATURES = """event_type is not null and brand is not null and category is not null
    and "hour" is not null and "day" is not null and "month" is not null and isfinite(price)"""

PRICE_FENCES_CTE = """
priced as (select * from event_history where category is not null and isfinite(price)),
fences as (
    select *, q1 - (1.5 * (q3 - q1) + 1e-9) as low_fence,
           q3 + (1.5 * (q3 - q1) + 1e-9) as high_fence
    from (select category, quantile_cont(price, 0.25) as q1, quantile_cont(price, 0.5) as median,
                 quantile_cont(price, 0.75) as q3
          from priced group by category))"""


def basket_members_cte(
    item_expr: str = "product_name",
    condition: str = "event_type = 'purchase'",
    table: str = "event_history",
    name: str = "members",
) -> str:
    """Build the ``members(user_session, item)`` CTE for baskets with two or more items."""
    return f"""
{name} as (
    select * from (select distinct user_session, {item_expr} as item from {table}
                   where ({condition}) and user_session is not null and {item_expr} is not null)
    qualify count(*) over (partition by user_session) >= 2)"""


def frequent_itemsets_cte(min_support: str) -> str:
    """Build the ``itemsets(items, freq, n)`` CTE from ``members``. Requires ``with recursive``."""
    return f"""
total as (select count(distinct user_session) as n from members),
held(user_session, items) as (
    select user_session, [item] from members
    qualify count(*) over (partition by item) >= {min_support} * (select n from total)
    union all
    select held.user_session, list_append(items, item)
    from held join members on members.user_session = held.user_session and item > items[-1]
    qualify count(*) over (partition by items, item) >= {min_support} * (select n from total)),
itemsets as (select items, count(*) as freq, (select n from total) as n from held group by items)"""


ITEMSET_REPORT_COLUMNS = """array_to_string(items, ' | ') as items_str, freq, freq / n as support,
       len(items)::int as itemset_size"""


def association_rules_cte(min_confidence: str) -> str:
    """Build the ``rules`` CTE from ``itemsets``, with rule metrics and their underlying counts."""
    return f"""
splits as (select *, list_filter(items, lambda item: item <> consequent) as antecedent
           from (select *, unnest(items) as consequent from itemsets where len(items) > 1)),
rules as (
    select splits.*, a.freq as antecedent_freq, c.freq as consequent_freq,
           array_to_string(antecedent, ' + ') as antecedent_str, consequent as consequent_str,
           splits.freq / splits.n as support, splits.freq / a.freq as confidence,
           splits.freq * splits.n / (a.freq * c.freq) as lift
    from splits join itemsets a on a.items = antecedent join itemsets c on c.items = [consequent]
    where splits.freq >= {min_confidence} * a.freq)"""
