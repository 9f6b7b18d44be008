"""DuckDB reference queries for the exact jobs in ``recommendations``.

These queries enumerate all item pairs in every basket, so they are only suitable for test data.
"""

from cartlens.plans.common_sql import basket_members_cte
from cartlens.plans.mining_sql import WITH_PRODUCT_RULES

_PARTNERS = f"""
{basket_members_cte("product_id")},
counts as (select item, count(*) as baskets from members group by item),
partners as (
    select a.item as product_id, b.item as partner_id, count(*) as together,
           own.baskets as own_baskets, other.baskets as other_baskets
    from members a join members b on a.user_session = b.user_session and a.item <> b.item
    join counts own on own.item = a.item join counts other on other.item = b.item
    group by all having count(*) >= 2)"""

CART_SUGGESTIONS = f"""
{WITH_PRODUCT_RULES},
carts as (select user_session, list(distinct product_name) as cart from event_batch
          where event_type = 'cart' and user_session is not null and product_name is not null
          group by user_session)
select user_session, consequent as product_name, count(*) as rule_count,
       max(confidence) as confidence
from carts join rules on list_has_all(cart, antecedent) and not list_contains(cart, consequent)
group by user_session, consequent
"""

SUGGESTION_OUTCOMES = f"""
select product_name, count(*) as suggested, count(*) filter (taken) as bought,
       bought / suggested as hit_rate, avg(confidence) as mean_confidence
from (select *, exists (select 1 from event_batch later
                        where event_type = 'purchase' and later.user_session = offers.user_session
                          and later.product_name = offers.product_name) as taken
      from ({CART_SUGGESTIONS}) offers)
group by product_name
"""

BOUGHT_TOGETHER = f"""
with {_PARTNERS}
select product_id,
       (row_number() over (partition by product_id order by together desc, partner_id))::int
           as position,
       partner_id, together, together / own_baskets as confidence,
       confidence * (select count(distinct user_session) from members) / other_baskets as lift
from partners qualify position <= 10
"""

PRODUCT_FAMILIES = f"""
with recursive {_PARTNERS},
links as (
    select product_id, partner_id from partners
    qualify row_number() over (
        partition by product_id
        order by together / (own_baskets + other_baskets - together) desc, partner_id) = 1),
both_ways as (select * from links union select partner_id, product_id from links),
reaches(product_id, member) as (
    select product_id, product_id from links
    union
    select partner_id, member from reaches join both_ways using (product_id)
    where member < partner_id)
select product_id, min(member) as group_id, count(*) over (partition by min(member)) as group_size
from reaches group by product_id
"""
