"""Brute-force DuckDB SQL reference queries for some of the corpus jobs."""

URL_VERDICTS = """
with rules(verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts as (
    select row_number() over () as page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, p.host, p.path, r.host || r.path as rule, coalesce(r.verdict, 'allow') as verdict
from parts p
left join rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
qualify row_number() over (partition by page order by length(r.host || r.path) desc) = 1
"""

VECTOR_COMPONENTS = """
with recursive vectors as materialized (
    select row_number() over () as node, vec_id, label, embedding::double[] as vector
    from embeddings
),
usable as materialized (
    select * from vectors
    where len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      and len(list_filter(vector, lambda x: x <> 0)) > 0
),
links as materialized (
    select a.node, b.node as other
    from usable a join usable b on a.label = b.label and a.node <> b.node
    where case when len(a.vector) = len(b.vector)
               then list_cosine_similarity(a.vector, b.vector) >= 0.98 end
),
reached(node, vec_id) as (
    select node, vec_id from vectors
    union
    select links.node, reached.vec_id from links join reached on links.other = reached.node
),
components as (select node, min(vec_id) as component_id from reached group by node)
select vec_id, (select count(*) from links where links.node = vectors.node) as n_links,
       component_id, coalesce(vec_id = component_id, false) as kept
from vectors join components using (node)
"""
