"""DuckDB reference queries for the querying jobs with their default arguments."""

from shelfmark.jobs.loading_sql import OFFER_TABLE
from shelfmark.jobs.querying import FEATURED_PRODUCT
from shelfmark.jobs.shared_sql import (
    DISTINCT_READS,
    position,
    price_spreads_sql,
    round_to_tenth_sql,
)

_PRODUCT_PRICE_ORDER = "price DESC, p.uniq_id NULLS LAST, p.id_prod"
_OFFER_PRICE_ORDER = "prix DESC NULLS LAST, num_offre, offer_id"
_QUESTION_ORDER = "q.uniq_id, num_echange, question_id"

PRODUCTS_PER_CATEGORY = f"""
    SELECT {position("count(*) DESC, categorie_1 NULLS LAST")}, count(*) AS nombre, categorie_1
    FROM produits GROUP BY categorie_1"""

_RANKED_MANUFACTURERS = f"""(
    SELECT {position("count(*) DESC, manufacturer NULLS LAST")}, manufacturer,
           count(*) AS nb_produits, avg(price) AS prix_moyen
    FROM produits GROUP BY manufacturer)"""

TOP_MANUFACTURERS = f"SELECT * FROM {_RANKED_MANUFACTURERS} WHERE position <= 10"

PRODUCTS_IN_PRICE_RANGE = f"""
    SELECT {position(_PRODUCT_PRICE_ORDER)}, product_name, {round_to_tenth_sql("price")} AS prix, stock
    FROM produits p WHERE price BETWEEN 10 AND 19.25 QUALIFY position <= 10"""

SELLER_PRICE_SPREAD = f"""
    SELECT uniq_id, mini, maxi, ecart FROM {price_spreads_sql("vendeurs")}
    WHERE ecart > 0 ORDER BY uniq_id NULLS LAST LIMIT 10"""

PRICE_SPREAD_FROM_EXPORT = f"""
    SELECT uniq_id, mini, maxi, ecart FROM {price_spreads_sql(f"({OFFER_TABLE})")} WHERE ecart > 0"""

MATCHING_CONVERSATIONS = f"""
    SELECT {position(_QUESTION_ORDER)}, uniq_id, conversation
    FROM questions q WHERE conversation LIKE '%battery%' QUALIFY position <= 10"""

OFFERS_FOR_PRODUCT = f"""
    SELECT {position(_OFFER_PRICE_ORDER)}, prix, revendeur, uniq_id
    FROM vendeurs WHERE uniq_id = '{FEATURED_PRODUCT}'"""

REVIEWS_ON_DATE = """
    SELECT resume, note, date_clean, commentaire FROM reviews WHERE date_clean = '2022-12-28'"""

PRODUCTS_ASKED_ABOUT = """
    SELECT uniq_id, count(*) AS n_questions,
           (SELECT count(*) FROM reviews r
            WHERE r.uniq_id = q.uniq_id AND date_clean >= '2022-01-01') AS n_reviews,
           (SELECT min(prix) FROM vendeurs v WHERE v.uniq_id = q.uniq_id) AS min_prix
    FROM questions q
    WHERE contains(conversation, 'What''s') AND uniq_id IN (SELECT uniq_id FROM produits)
    GROUP BY uniq_id"""

_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

_VALIDATED_READS = f"""(
    SELECT *, concat_ws(',',
        if(route = 'reviews' AND (strftime(try_cast(date_comm AS DATE), '%Y-%m-%d') = date_comm
           AND regexp_full_match(date_comm, '[0-9]{{4}}-.*') AND date_comm >= '0001') IS NOT TRUE,
           'date_comm', NULL),
        if(route = 'spread' AND NOT regexp_full_match(ecart, {_DECIMAL_PATTERN}), 'ecart', NULL),
        if(route = 'product' AND id_prod IS NULL, 'id_prod', NULL),
        if(route = 'price_range' AND regexp_full_match(maxi, {_DECIMAL_PATTERN}) IS NOT TRUE, 'maxi', NULL),
        if(route = 'price_range' AND regexp_full_match(mini, {_DECIMAL_PATTERN}) IS NOT TRUE, 'mini', NULL),
        if(route = 'search' AND mot IS NULL, 'mot', NULL),
        if(route IN ('manufacturers', 'price_range', 'spread', 'search')
           AND NOT regexp_full_match(nb, '[0-9]{{1,9}}'), 'nb', NULL),
        if(route NOT IN ('product', 'offers', 'price_range', 'spread', 'search', 'reviews',
                         'manufacturers', 'categories'), 'route', NULL),
        if(route = 'offers' AND uniq_id IS NULL, 'uniq_id', NULL)
    ) AS invalid_params, invalid_params = '' AS valid FROM {DISTINCT_READS})"""

READ_VALIDITY = (
    f"SELECT request_id, route, valid, invalid_params FROM {_VALIDATED_READS}"
)


def _requests_sql(route: str) -> str:
    return f"""(
        SELECT request_id, uniq_id AS product_id, mot, try_cast(date_comm AS DATE) AS day,
               try_cast(mini AS DOUBLE) AS low, try_cast(maxi AS DOUBLE) AS high,
               coalesce(try_cast(ecart AS DOUBLE), 0) AS threshold,
               coalesce(try_cast(nb AS INTEGER), 10) AS nb
        FROM {_VALIDATED_READS} WHERE valid AND route = '{route}')"""


PRICE_RANGE_RESPONSES = f"""
    SELECT request_id, {position(_PRODUCT_PRICE_ORDER, "request_id")}, id_prod, product_name,
           {round_to_tenth_sql("price")} AS prix, stock
    FROM {_requests_sql("price_range")} JOIN produits p ON price BETWEEN low AND high
    QUALIFY position <= nb"""

SPREAD_RESPONSES = f"""
    SELECT request_id, {position("uniq_id NULLS LAST", "request_id")}, uniq_id, mini, maxi, ecart
    FROM {_requests_sql("spread")} JOIN {price_spreads_sql("vendeurs")} ON ecart > threshold
    QUALIFY position <= nb"""

SEARCH_RESPONSES = f"""
    SELECT request_id, {position(_QUESTION_ORDER, "request_id")}, question_id, uniq_id, conversation
    FROM {_requests_sql("search")} JOIN questions q ON conversation LIKE '%' || mot || '%'
    QUALIFY position <= nb"""

OFFER_RESPONSES = f"""
    SELECT request_id, {position(_OFFER_PRICE_ORDER, "request_id")}, offer_id, uniq_id, revendeur, prix
    FROM {_requests_sql("offers")} JOIN vendeurs ON uniq_id = product_id"""

MANUFACTURER_RESPONSES = f"""
    SELECT request_id, m.*
    FROM {_requests_sql("manufacturers")} JOIN {_RANKED_MANUFACTURERS} m ON m.position <= nb"""

REVIEWS_OF_REQUESTED_DAYS = f"""
    SELECT review_id, date_clean, resume, note, commentaire, count(*) AS n_requests
    FROM reviews JOIN {_requests_sql("reviews")} ON date_clean = day GROUP BY ALL"""
