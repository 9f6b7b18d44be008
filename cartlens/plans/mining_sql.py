"""DuckDB SQL reference queries for the jobs in ``mining``."""

from cartlens.plans.common_sql import (
    ITEMSET_REPORT_COLUMNS,
    PARSED_LOG_CTE,
    basket_members_cte,
    association_rules_cte,
    frequent_itemsets_cte,
)

_RULE_REPORT_COLUMNS = "antecedent_str, consequent_str, support, confidence, lift"
_NAMED_PURCHASE = "event_type = 'purchase' and product_name is not null"
_CATEGORY_MEMBERS = basket_members_cte("category", _NAMED_PURCHASE)
_WITH_CATEGORY_ITEMSETS = (
    f"with recursive {_CATEGORY_MEMBERS}, {frequent_itemsets_cte('0.005')}"
)
_WITH_PRODUCT_ITEMSETS = (
    f"with recursive {basket_members_cte()}, {frequent_itemsets_cte('0.01')}"
)
WITH_PRODUCT_RULES = f"{_WITH_PRODUCT_ITEMSETS}, {association_rules_cte('0.3')}"

SESSION_BASKETS = f"""
with {basket_members_cte()}
select user_session, list(item order by item) as items, count(*)::int as basket_size
from members group by user_session
"""

BASKET_SIZES = (
    f"select basket_size, count(*) as baskets from ({SESSION_BASKETS}) group by all"
)

PRODUCT_ITEMSETS = (
    f"{_WITH_PRODUCT_ITEMSETS} select {ITEMSET_REPORT_COLUMNS} from itemsets"
)

CATEGORY_ITEMSETS = (
    f"{_WITH_CATEGORY_ITEMSETS} select {ITEMSET_REPORT_COLUMNS} from itemsets"
)

ALL_EVENT_ITEMSETS = f"""
with recursive {basket_members_cte(condition="true")}, {frequent_itemsets_cte("0.01")}
select {ITEMSET_REPORT_COLUMNS} from itemsets
"""

PRODUCT_RULES = f"{WITH_PRODUCT_RULES} select {_RULE_REPORT_COLUMNS} from rules"

CATEGORY_RULES = f"""
{_WITH_CATEGORY_ITEMSETS}, {association_rules_cte("0.2")}
select {_RULE_REPORT_COLUMNS} from rules
"""

CART_BRAND_RULES = f"""
with recursive {basket_members_cte("brand", "event_type = 'cart'")}, {frequent_itemsets_cte("0.01")},
{association_rules_cte("0.3")}
select {_RULE_REPORT_COLUMNS} from rules
"""

MAXIMAL_ITEMSETS = f"""
{_WITH_PRODUCT_ITEMSETS}
select {ITEMSET_REPORT_COLUMNS} from itemsets small
where not exists (select 1 from itemsets large
                  where len(large.items) > len(small.items)
                    and list_has_all(large.items, small.items))
"""

CLOSED_ITEMSETS = f"""
{_WITH_PRODUCT_ITEMSETS}
select {ITEMSET_REPORT_COLUMNS} from itemsets small
where not exists (select 1 from itemsets large
                  where large.freq = small.freq and len(large.items) > len(small.items)
                    and list_has_all(large.items, small.items))
"""

TOP_ITEMSETS = f"""
select list_name,
       (row_number() over (partition by list_name order by freq desc, items_str))::int as position,
       items_str, freq, support, itemset_size
from ({PRODUCT_ITEMSETS})
join (values ('all', null, 20), ('singles', 1, 15), ('pairs', 2, 15), ('triples', 3, 10))
     lists(list_name, size, places) on size is null or size = itemset_size
qualify position <= places
"""

ITEMSET_SIZES = (
    f"select itemset_size, count(*) as itemsets from ({PRODUCT_ITEMSETS}) group by all"
)

MONTHLY_ITEMSETS = f"""
with recursive members as (
    select *, count(distinct user_session) over (partition by "year", "month") as n
    from (select * from (select distinct "year", "month", user_session, product_name as item
                         from event_history where event_type = 'purchase')
          where columns(*) is not null
          qualify count(*) over (partition by "year", "month", user_session) >= 2)),
held("year", "month", n, user_session, items) as (
    select "year", "month", n, user_session, [item] from members
    qualify count(*) over (partition by "year", "month", item) >= greatest(0.01 * n, 3)
    union all
    select "year", "month", n, user_session, list_append(items, item)
    from held join members using ("year", "month", n, user_session) where item > items[-1]
    qualify count(*) over (partition by "year", "month", items, item) >= greatest(0.01 * n, 3))
select "year", "month", {ITEMSET_REPORT_COLUMNS}
from (select "year", "month", n, items, count(*) as freq from held group by all)
"""

VIEW_SEQUENCES = f"""
with recursive {PARSED_LOG_CTE},
members as (
    select *, count(distinct user_session) over () as n
    from (select user_session, levels[2] as item, min(clock) as first_seen from log
          where event_type = 'view' and user_session is not null and clock is not null
            and levels[2] is not null
          group by user_session, levels[2]
          qualify count(*) over (partition by user_session) >= 2)),
followed(n, user_session, items, reached) as (
    select n, user_session, [item], first_seen from members
    union all
    select n, user_session, list_append(items, item), first_seen
    from followed join members using (n, user_session) where first_seen > reached
    qualify count(*) over (partition by items, item) >= greatest(0.01 * n, 3))
select array_to_string(items, ' > ') as sequence_str, len(items)::int as sequence_length,
       count(*) as freq, count(*) / n as support
from followed where len(items) > 1 group by items, n
"""

STRONG_RULES = f"""
{_WITH_PRODUCT_ITEMSETS}, {association_rules_cte("0.4")}
select {_RULE_REPORT_COLUMNS},
       (row_number() over (order by lift desc, antecedent_str, consequent_str))::int as position
from rules where freq * n > antecedent_freq * consequent_freq
"""

PRODUCTIVE_RULES = f"""
{_WITH_PRODUCT_ITEMSETS}, {association_rules_cte("0")}
select {_RULE_REPORT_COLUMNS},
       confidence - greatest(
           consequent_freq / n,
           (select max(short.confidence) from rules short
            where short.consequent = long.consequent and short.antecedent <> long.antecedent
              and list_has_all(long.antecedent, short.antecedent))) as improvement
from rules long where freq >= 0.3 * antecedent_freq and improvement > 0
"""

RULE_SIGNIFICANCE = f"""
{WITH_PRODUCT_RULES},
cells as (
    select *, antecedent_freq / n as first, consequent_freq / n as second,
           unnest([freq, antecedent_freq - freq, consequent_freq - freq,
                   n - antecedent_freq - consequent_freq + freq]) as observed,
           unnest([first * second, first * (1 - second), (1 - first) * second,
                   (1 - first) * (1 - second)]) * n as expected
    from rules)
select {_RULE_REPORT_COLUMNS}, support - first * second as leverage,
       (1 - second) / nullif(1 - confidence, 0) as conviction,
       if(min(expected) > 0, sum((observed - expected) ^ 2 / expected), null) as chi_square
from cells group by all
"""

TOP_RULES = f"""
{WITH_PRODUCT_RULES}
select ranked_by,
       (row_number() over (partition by ranked_by
                           order by measure desc, antecedent_str, consequent_str))::int as position,
       {_RULE_REPORT_COLUMNS}, antecedent_str || '  →  ' || consequent_str as rule_label,
       position <= 15 as in_chart
from (select *, unnest(['lift', 'confidence']) as ranked_by, unnest([lift, confidence]) as measure
      from rules)
qualify position <= 20
"""

RULE_SUMMARY = f"""
{WITH_PRODUCT_RULES}
select count(*) as rule_count, min(confidence) as conf_min, max(confidence) as conf_max,
       avg(confidence) as conf_avg, min(lift) as lift_min, max(lift) as lift_max,
       avg(lift) as lift_avg, min(support) as supp_min, max(support) as supp_max
from rules
"""

THRESHOLD_GRID = f"""
with recursive {basket_members_cte()}, {frequent_itemsets_cte("0.005")}, {association_rules_cte("0")},
grid as (select *, unnest([0.2, 0.3, 0.4]) as c
         from (select unnest([0.005, 0.01, 0.02, 0.05]) as s))
select s::double as min_support, c::double as min_confidence,
       (select count(*) from itemsets where freq >= s * n) as itemset_count,
       (select count(*) from rules where freq >= s * n and freq >= c * antecedent_freq)
           as rule_count,
       (select count(*) from rules where freq >= s * n and freq >= c * antecedent_freq
           and freq * n > antecedent_freq * consequent_freq) as positive_rules
from grid
"""

RULES_ON_NEW_MONTH = f"""
{WITH_PRODUCT_RULES}, {basket_members_cte(table="event_batch", name="new_members")},
new_baskets as (select list(item) as basket from new_members group by user_session),
recounted as (
    select *, (select count(*) from new_baskets where list_has_all(basket, items)) as new_freq,
           (select count(*) from new_baskets where list_has_all(basket, antecedent)) as with_first,
           (select count(*) from new_baskets where list_contains(basket, consequent)) as with_second
    from rules)
select {_RULE_REPORT_COLUMNS}, new_freq, new_freq / nullif(with_first, 0) as new_confidence,
       new_confidence * (select count(*) from new_baskets) / nullif(with_second, 0) as new_lift
from recounted
"""
