"""DuckDB reference queries for the exact reports, using their default arguments."""

from shelfmark.jobs.shared_sql import (
    CATEGORISED_REVIEWS,
    CURRENT_PRODUCTS,
    DEDUPLICATED_REVIEWS,
    position,
    trimmed_or_null,
    words,
)
from shelfmark.schemas import CATEGORY_LEVELS

PRODUCT_OVERVIEW = f"""
    SELECT uniq_id, product_name, price, r.*, q.*, v.*
    FROM {CURRENT_PRODUCTS} p,
    LATERAL (SELECT count(*) AS n_reviews, avg(note) AS mean_note, max(date_clean) AS last_review
             FROM reviews WHERE uniq_id = p.uniq_id) r,
    LATERAL (SELECT count(*) AS n_questions FROM questions WHERE uniq_id = p.uniq_id) q,
    LATERAL (SELECT count(*) AS n_offers, count(DISTINCT nullif(revendeur, '')) AS n_sellers,
                    min(prix) AS min_prix, max(prix) AS max_prix
             FROM vendeurs WHERE uniq_id = p.uniq_id) v"""

CATEGORY_ROLLUP = f"""
    SELECT CAST(depth AS INTEGER) AS depth,
           coalesce(array_to_string(levels[:depth], ' > '), '') AS path,
           count(*) AS n_products, count(*) FILTER (stock > 0) AS n_in_stock,
           avg(price) AS mean_price,
           coalesce(sum(price * stock) FILTER (price > 0 AND stock > 0), 0) AS stock_value
    FROM (SELECT price, stock, [{", ".join(map(trimmed_or_null, CATEGORY_LEVELS))}] AS levels,
                 unnest(range(6)) AS depth
          FROM produits)
    WHERE list_count(levels[:depth]) = depth GROUP BY ALL"""

CATALOG_FACETS = f"""
    SELECT concat_ws(',', if(grouping(category) = 0, 'category', NULL),
                          if(grouping(type_stock) = 0, 'type_stock', NULL),
                          if(grouping(price_band) = 0, 'price_band', NULL)) AS facets,
           category, type_stock, price_band, count(*) AS n_products
    FROM (SELECT {trimmed_or_null("categorie_1")} AS category, type_stock,
                 list_max([band FOR band IN [0, 5, 10, 20, 50, 100] IF band <= price]) AS price_band
          FROM produits)
    GROUP BY CUBE (category, type_stock, price_band) HAVING n_products > 0"""

MANUFACTURER_SHARE = f"""
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY n_products DESC) AS INT)
                  AS share_rank,
           sum(share * share) OVER (PARTITION BY category) AS concentration
    FROM (SELECT category, manufacturer, count(*) AS n_products,
                 count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
          FROM {CURRENT_PRODUCTS} WHERE manufacturer IS NOT NULL
          GROUP BY category, manufacturer)"""

TOP_RATED_PER_CATEGORY = f"""
    SELECT category, {position("avg(note) DESC, count(note) DESC, uniq_id", "category")},
           uniq_id, product_name, count(note) AS n_scored, avg(note) AS mean_note
    FROM {CURRENT_PRODUCTS} JOIN reviews USING (uniq_id) WHERE stock > 0
    GROUP BY category, uniq_id, product_name HAVING n_scored >= 5 QUALIFY position <= 10"""

TEXT_SCORES = f"""
    WITH documents AS (
        SELECT id_prod, {words("concat_ws(' ', product_name, description)")} AS words FROM produits
    ), hits AS (
        SELECT id_prod, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
        FROM (SELECT id_prod, len(words) AS size, unnest(words) AS word FROM documents)
        WHERE word IN ('wooden', 'truck', 'battery') GROUP BY id_prod, size, word)
    SELECT id_prod, CAST(count(*) AS INTEGER) AS n_matched, sum(
        ln(1 + ((SELECT count(*) FROM documents) - d + 0.5) / (d + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM documents)))) AS score
    FROM hits GROUP BY id_prod"""

_OFFER_CTES = """
    WITH offers AS (
        SELECT * FROM vendeurs WHERE uniq_id IS NOT NULL AND prix > 0 AND revendeur <> ''
    ), prices AS (
        SELECT uniq_id, revendeur, min(prix) AS prix, count(*) AS n FROM offers GROUP BY ALL)"""

CHEAPEST_OFFERS = f"""{_OFFER_CTES}
    SELECT uniq_id, revendeur, prix,
           (SELECT min(prix) FROM offers rival
            WHERE rival.uniq_id = o.uniq_id AND rival.revendeur <> o.revendeur) AS rival_prix,
           price, prix < price AS beats_list
    FROM offers o JOIN {CURRENT_PRODUCTS} USING (uniq_id)
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY prix, offer_id) = 1"""

SELLER_SCORECARD = f"""{_OFFER_CTES}
    SELECT revendeur, CAST(sum(n) AS BIGINT) AS n_offers, count(*) AS n_products,
           count(*) FILTER (contested) AS n_contested,
           count(*) FILTER (contested AND prix = lowest) AS n_cheapest,
           avg(prix / lowest) FILTER (contested) AS price_index
    FROM (SELECT *, count(*) OVER product > 1 AS contested, min(prix) OVER product AS lowest
          FROM prices WINDOW product AS (PARTITION BY uniq_id))
    GROUP BY revendeur"""

SELLER_COMPETITORS = f"""{_OFFER_CTES}
    SELECT a.revendeur AS seller_a, b.revendeur AS seller_b, count(*) AS n_shared,
           count(*) FILTER (a.prix < b.prix) AS a_cheaper,
           count(*) FILTER (b.prix < a.prix) AS b_cheaper
    FROM prices a JOIN prices b ON a.uniq_id = b.uniq_id AND a.revendeur < b.revendeur
    GROUP BY ALL HAVING n_shared >= 2"""

MONTHLY_REVIEW_TREND = f"""
    WITH months AS (
        SELECT category, CAST(date_trunc('month', date_clean) AS DATE) AS month,
               count(*) AS n_reviews, avg(note) AS mean_note
        FROM {CATEGORISED_REVIEWS} WHERE date_clean IS NOT NULL GROUP BY ALL)
    SELECT m.*, coalesce(p.n_reviews, 0) AS prev_reviews, p.mean_note AS prev_mean_note
    FROM months m LEFT JOIN months p
      ON p.category IS NOT DISTINCT FROM m.category AND p.month + INTERVAL 1 MONTH = m.month"""

ROLLING_PRODUCT_RATING = """
    SELECT DISTINCT uniq_id, date_clean, count(*) OVER (PARTITION BY uniq_id, date_clean) AS n_day,
           count(*) OVER recent AS n_30d, avg(note) OVER recent AS mean_30d,
           avg(note) OVER (PARTITION BY uniq_id ORDER BY date_clean) AS mean_to_date
    FROM reviews WHERE note IS NOT NULL AND date_clean IS NOT NULL
    WINDOW recent AS (PARTITION BY uniq_id ORDER BY date_clean RANGE INTERVAL 29 DAYS PRECEDING)"""

LATEST_REVIEWS = f"""
    SELECT uniq_id, {position("date_clean DESC NULLS LAST, num_review", "uniq_id")},
           review_id, date_clean, note, resume
    FROM {DEDUPLICATED_REVIEWS} QUALIFY position <= 3"""

REVIEW_BURSTS = """
    WITH top AS (SELECT uniq_id, date_clean AS day FROM reviews WHERE note = 5 AND day IS NOT NULL),
    busy AS (
        SELECT uniq_id, day, count(*) AS n,
               day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY uniq_id ORDER BY day) AS opens
        FROM top GROUP BY uniq_id, day HAVING n >= 2),
    runs AS (
        SELECT uniq_id, min(day) AS first_day, max(day) AS last_day,
               CAST(sum(n) AS BIGINT) AS n_reviews
        FROM (SELECT *, count_if(opens) OVER (PARTITION BY uniq_id ORDER BY day) AS run FROM busy)
        GROUP BY uniq_id, run)
    SELECT r.*, count(day) AS n_before
    FROM runs r LEFT JOIN top
      ON top.uniq_id = r.uniq_id AND day BETWEEN first_day - 30 AND first_day - 1
    GROUP BY ALL HAVING n_reviews >= 5 AND n_reviews > n_before"""

REVIEWER_PROFILES = f"""
    WITH signed AS (
        SELECT *, {trimmed_or_null("qui")} AS reviewer FROM reviews WHERE reviewer IS NOT NULL)
    SELECT reviewer, count(*) AS n_reviews, count(DISTINCT uniq_id) AS n_products,
           min(date_clean) AS first_day, max(date_clean) AS last_day, avg(note) AS mean_note,
           avg(peers) FILTER (note IS NOT NULL) AS peer_note
    FROM (SELECT *, (SELECT avg(note) FROM signed other
                     WHERE other.uniq_id = own.uniq_id AND other.reviewer <> own.reviewer) AS peers
          FROM signed own)
    GROUP BY reviewer"""

COMPLAINT_TERMS = f"""
    WITH uses AS (
        SELECT category, note,
               unnest(list_distinct({words("concat_ws(' ', resume, commentaire)")})) AS word
        FROM {CATEGORISED_REVIEWS}
    ), counts AS (
        SELECT category, word, count(*) FILTER (note <= 2) AS n_low,
               count(*) FILTER (note >= 4) AS n_high, (n_low + 1) / (n_high + 1) AS ratio
        FROM uses GROUP BY category, word)
    SELECT category, {position("ratio DESC, n_low DESC, word", "category")},
           word, n_low, n_high, ratio
    FROM counts WHERE n_low >= 3 QUALIFY position <= 10"""

_ANSWER = "regexp_extract(conversation, '(?s)//(.*)', 1)"

UNANSWERED_QUESTIONS = f"""
    SELECT uniq_id, count(*) AS n_questions, count(*) FILTER (is_open) AS n_unanswered,
           first(question ORDER BY num_echange, question_id) FILTER (is_open) AS first_question
    FROM (SELECT *, {trimmed_or_null("split_part(conversation, '//', 1)")} AS question,
                 {trimmed_or_null(_ANSWER)} IS NULL AS is_open
          FROM questions)
    WHERE question IS NOT NULL GROUP BY uniq_id HAVING n_unanswered > 0"""
