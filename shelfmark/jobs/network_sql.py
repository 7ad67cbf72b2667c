"""DuckDB reference queries for the exact graph analysis jobs with their default arguments."""

from shelfmark.jobs.querying import FEATURED_PRODUCT
from shelfmark.jobs.shared_sql import CURRENT_PRODUCTS, trimmed

_NETWORK_CTES = f"""
    WITH RECURSIVE products AS {CURRENT_PRODUCTS},
    lists AS (
        SELECT 'bought' AS kind, uniq_id,
               string_split(customers_who_bought_this_item_also_bought, '|') AS entries
        FROM products
        UNION ALL
        SELECT 'viewed', uniq_id, string_split(items_customers_buy_after_viewing_this_item, '|')
        FROM products),
    links AS (
        SELECT kind, uniq_id, {trimmed("string_split(entry, '/')[-1]")} AS target_id,
               CAST(min(place) - 1 AS INTEGER) AS position
        FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
              FROM lists)
        WHERE target_id NOT IN ('', uniq_id) GROUP BY ALL),
    edges AS (
        SELECT uniq_id, target_id FROM links
        WHERE kind = 'bought' AND target_id IN (SELECT uniq_id FROM products))"""

ALSO_BOUGHT_LINKS = f"{_NETWORK_CTES} SELECT * FROM edges"

RELATED_PRODUCT_LINKS = f"""{_NETWORK_CTES}
    SELECT *, target_id IN (SELECT uniq_id FROM products) AS known,
           EXISTS (FROM links back WHERE back.kind = l.kind
                   AND back.uniq_id = l.target_id AND back.target_id = l.uniq_id) AS mutual
    FROM links l"""

CATEGORY_CROSS_SELL = f"""{_NETWORK_CTES}
    SELECT a.category AS from_category, b.category AS to_category, count(*) AS n_links,
           n_links / sum(count(*)) OVER (PARTITION BY a.category) AS share,
           share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY b.category) AS lift
    FROM edges JOIN products a USING (uniq_id) JOIN products b ON b.uniq_id = target_id
    GROUP BY a.category, b.category"""

PRODUCT_FAMILIES = f"""{_NETWORK_CTES},
    ties AS (SELECT * FROM edges UNION SELECT target_id, uniq_id FROM edges),
    reach AS (
        SELECT uniq_id, uniq_id AS origin FROM products
        UNION
        SELECT target_id, origin FROM reach JOIN ties USING (uniq_id) WHERE origin < target_id)
    SELECT uniq_id, min(origin) AS family_id,
           count(*) OVER (PARTITION BY min(origin)) AS family_size
    FROM reach GROUP BY uniq_id"""

HOPS_TO_PRODUCT = f"""{_NETWORK_CTES},
    paths (uniq_id, hops, next_id) USING KEY (uniq_id) AS (
        SELECT uniq_id, 0, CAST(NULL AS VARCHAR) FROM products WHERE uniq_id = '{FEATURED_PRODUCT}'
        UNION ALL
        SELECT e.uniq_id, min(hops) + 1, min(target_id)
        FROM edges e JOIN paths ON paths.uniq_id = e.target_id
        WHERE e.uniq_id NOT IN (SELECT uniq_id FROM recurring.paths) GROUP BY e.uniq_id)
    SELECT * FROM paths"""
