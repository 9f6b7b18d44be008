"""DuckDB reference queries for the jobs in ``reports``."""

from cartlens.plans.common_sql import (
    IS_COMPLETE,
    DEDUPLICATED_LOG_CTE,
    basket_members_cte,
    association_rules_cte,
    frequent_itemsets_cte,
)

_ITEMSET_LABEL = "array_to_string(items, ' | ')"
_RULE_LABEL = "antecedent_str || ' > ' || consequent_str"
_IS_STRONG = (
    "freq >= 0.4 * antecedent_freq and freq * n > antecedent_freq * consequent_freq"
)
_BASKETS = "baskets as (select count(*) as size from members group by user_session)"

FULL_REPORT_HEADLINES = f"""
with recursive {DEDUPLICATED_LOG_CTE},
{basket_members_cte("levels[2]", f"event_type = 'purchase' and {IS_COMPLETE}", "log")}, {_BASKETS},
{frequent_itemsets_cte("0.01")}, {association_rules_cte("0.3")}
select 'event_types' as section, event_type as label, count(*)::double as value
from log where {IS_COMPLETE} and event_type <> 'view' group by event_type
union all select 'basket_sizes', size::varchar, count(*) from baskets group by size
union all (select 'top_pairs', {_ITEMSET_LABEL} as label, freq from itemsets
           where len(items) = 2 order by freq desc, label limit 15)
union all select 'rule_summary', 'conf_avg', avg(confidence) from rules
union all select 'rule_summary', 'lift_avg', avg(lift) from rules
union all select 'strong_rules', {_RULE_LABEL}, lift from rules where {_IS_STRONG}
"""

_CART_CATEGORY_RULES = f"""
with recursive {basket_members_cte("category", "event_type = 'cart' and brand is not null")},
{frequent_itemsets_cte("0.005")}, {association_rules_cte("0.2")}
select 'category_rules', 0, {_RULE_LABEL}, lift from rules
"""

_CART_BRAND_LINES = f"""
with recursive {basket_members_cte("brand", "event_type = 'cart'")}, {_BASKETS},
{frequent_itemsets_cte("0.01")}, {association_rules_cte("0.3")}
select 'basket_sizes' as section, size, size::varchar as label, count(*)::double as value
from baskets group by size
union all select 'itemset_sizes', len(items), len(items)::varchar, count(*)
          from itemsets group by len(items)
union all select 'top_itemsets', 0, {_ITEMSET_LABEL}, freq from itemsets
union all select 'top_rules', 0, {_RULE_LABEL}, confidence from rules
union all select 'strong_rules', 0, {_RULE_LABEL}, lift from rules where {_IS_STRONG}
"""

CART_BRAND_HEADLINES = f"""
select section,
       (row_number() over (partition by section order by size, value desc, label))::int as position,
       label, value
from (select * from ({_CART_BRAND_LINES}) union all select * from ({_CART_CATEGORY_RULES}))
qualify position <= 20 or section not in ('top_itemsets', 'top_rules')
"""
