"""Seller pricing and competition reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.products import current_products
from shelfmark.plans.lineage import materialize
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import (
    find_hot_keys,
    lookup_join,
    shuffle_partitions,
    tiled_join,
)

# Sellers sharing k products match on k(k-1)/2 product pairs, so only small catalogs are paired.
_MAX_NARROW_SELLER_PRODUCTS = 16
# Up to this many sellers per product, a self-join is too cheap to be worth replacing with a lookup.
_MAX_UNTILED_SELLERS = 16


def valid_offers(offers: DataFrame) -> DataFrame:
    """Return offers with a product ID, a non-empty seller and a positive price."""
    return offers.filter(
        F.isnotnull("uniq_id") & (F.col("prix") > 0) & (F.col("revendeur") != "")
    )


def seller_prices(offers: DataFrame) -> DataFrame:
    """Return the minimum ``prix`` and the offer count per product and seller."""
    grouped = valid_offers(offers).groupBy("uniq_id", "revendeur")
    return grouped.agg(F.min("prix").alias("prix"), F.count("*").alias("n_offers"))


def cheapest_offers(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each product's cheapest offer, best price from any other seller, and list price."""
    best_per_seller = (
        valid_offers(offers)
        .groupBy("uniq_id", "revendeur")
        .agg(F.min(F.struct("prix", "offer_id")).alias("best"))
    )
    best_per_product = (
        top_n_per_group(best_per_seller, ["uniq_id"], ["best"], 2)
        .groupBy("uniq_id")
        .agg(
            F.min_by("revendeur", "position").alias("revendeur"),
            F.min("best.prix").alias("prix"),
            F.min(F.when(F.col("position") == 2, F.col("best.prix"))).alias(
                "rival_prix"
            ),
        )
    )
    list_prices = current_products(products, "price").drop("id_prod")
    return best_per_product.join(list_prices, "uniq_id").withColumn(
        "beats_list", F.col("prix") < F.col("price")
    )


def seller_scorecard(offers: DataFrame) -> DataFrame:
    """Return offer counts, product counts and price competitiveness for each seller.

    ``n_cheapest`` and ``price_index`` cover only products with multiple sellers.
    """
    prices = seller_prices(offers)
    product_stats = prices.groupBy("uniq_id").agg(
        F.min("prix").alias("lowest"), (F.count("*") > 1).alias("contested")
    )
    hot_keys = find_hot_keys(valid_offers(offers), ["uniq_id"])
    price = F.col("prix")
    lowest_price = F.col("lowest")
    is_contested = F.col("contested")
    return (
        lookup_join(
            prices, product_stats, ["uniq_id"], row_id="revendeur", hot=hot_keys
        )
        .groupBy("revendeur")
        .agg(
            F.sum("n_offers").alias("n_offers"),
            F.count("*").alias("n_products"),
            F.count_if(is_contested).alias("n_contested"),
            F.count_if(is_contested & (price == lowest_price)).alias("n_cheapest"),
            F.avg(F.when(is_contested, price / lowest_price)).alias("price_index"),
        )
    )


def seller_rivals(offers: DataFrame) -> DataFrame:
    """Return seller pairs that share at least two products, and how often each seller is cheaper.

    A self-join on a popular product would mostly produce pairs that share nothing else.
    Narrow sellers (those with a few popular products) are therefore joined to each other on product
    pairs, which yields only qualifying pairs. The remaining (wide) sellers are joined to all
    sellers on single products. Both joins use numeric surrogate keys for sellers and products,
    which are much smaller than the original strings.
    """
    listings = _multi_seller_listings(offers)
    n_products = F.count("*")
    n_sellers = F.col("crowd")
    n_sellers_on_other_products = F.sum(n_sellers) - F.max(n_sellers)
    is_narrow = (n_products <= _MAX_NARROW_SELLER_PRODUCTS) & (
        n_products**2 < n_sellers_on_other_products
    )
    has_dominant_product = (F.max(n_sellers) > _MAX_UNTILED_SELLERS) & (
        F.max(n_sellers) > n_sellers_on_other_products
    )
    seller_stats = listings.groupBy("revendeur").agg(
        n_products.alias("n_products"),
        is_narrow.alias("is_narrow"),
        F.when(has_dominant_product, F.max(F.struct("crowd", "product", "prix"))).alias(
            "held_back"
        ),
    )
    sellers = _materialize_with_ids(
        seller_stats.filter(F.col("n_products") >= 2).drop("n_products"), "seller"
    )
    listings = lookup_join(listings, sellers, ["revendeur"], row_id="product")
    listings = materialize(listings.drop("revendeur"))
    rivals = _narrow_seller_rivals(listings.filter("is_narrow")).unionByName(
        _wide_seller_rivals(listings)
    )
    return _restore_seller_names(rivals, sellers)


def _narrow_seller_rivals(listings: DataFrame) -> DataFrame:
    seller_listings = listings.select(
        "seller", F.struct("product", "prix").alias("listing")
    )
    pair_prices = F.array(F.col("first.prix"), F.col("second.prix"))
    product_pairs = materialize(
        seller_listings.groupBy("seller")
        .agg(F.sort_array(F.collect_list("listing")).alias("range"))
        .select("*", F.posexplode("range").alias("n_before", "second"))
        .withColumn("first", F.explode(F.slice("range", 1, F.col("n_before"))))
        .withColumn("pair", F.array("first.product", "second.product"))
        .select("seller", "pair", pair_prices.alias("prix"))
    )
    seller_pairs = _join_seller_pairs(product_pairs, product_pairs, "pair")
    totals = (
        seller_pairs.filter(F.col("seller_a") < F.col("seller_b"))
        .select("seller_a", "seller_b", F.inline(F.arrays_zip("prix_a", "prix_b")))
        .groupBy("seller_a", "seller_b")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in _pair_count_increments().items()
            )
        )
    )
    # k shared products produce k(k-1) rows, so each product is counted k-1 times.
    overcount_factor = F.floor(F.sqrt("n_shared"))
    return totals.withColumns(
        {
            name: (F.col(name) / overcount_factor).cast("bigint")
            for name in _pair_count_increments()
        }
    )


def _wide_seller_rivals(listings: DataFrame) -> DataFrame:
    """Return rival pairs in which at least one seller is not narrow.

    A seller's popular product is excluded from the self-join (``held_back``) if it has more sellers
    than all of that seller's other products combined. The join misses at most one shared product
    per pair: the excluded product with fewer sellers, which is looked up afterwards.
    """
    seller_a = F.col("seller_a")
    seller_b = F.col("seller_b")
    included_listings = listings.filter(~F.equal_null("product", "held_back.product"))
    is_popular = F.col("crowd") > _MAX_UNTILED_SELLERS
    pair_counts = (
        _wide_seller_pairs(
            included_listings.filter(~is_popular), included_listings.filter(is_popular)
        )
        .groupBy(seller_a, seller_b, "held_back_a", "held_back_b")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in _pair_count_increments().items()
            )
        )
    )
    is_excluded_by_a = F.col("held_back_a") == F.least("held_back_a", "held_back_b")

    def choose_side(if_a: str, if_b: str) -> Column:
        return F.when(is_excluded_by_a, F.col(if_a)).otherwise(F.col(if_b))

    lookup_keys = {
        "product": choose_side("held_back_a.product", "held_back_b.product"),
        "seller": choose_side("seller_b", "seller_a"),
    }
    prices = {
        "prix_a": choose_side("held_back_a.prix", "prix"),
        "prix_b": choose_side("prix", "held_back_b.prix"),
    }
    totals = {
        name: F.col(name) + F.when(condition, 1).otherwise(0)
        for name, condition in _pair_count_increments().items()
    }
    # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by a seller.
    final_counts = (
        pair_counts.withColumns(lookup_keys)
        .filter((F.col("n_shared") >= 2) | F.isnotnull("product"))
        .join(
            listings.filter(is_popular).select(*lookup_keys, "prix"),
            list(lookup_keys),
            "left",
        )
        .withColumns(prices)
        .withColumns(totals)
    )
    return final_counts.filter(F.col("n_shared") >= 2).select(
        seller_a, seller_b, *_pair_count_increments()
    )


def _restore_seller_names(rivals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Replace surrogate keys with seller names and order the sellers in each pair by name."""
    for side in "ab":
        names = sellers.select("seller", "revendeur").toDF(
            f"seller_{side}", f"name_{side}"
        )
        rivals = rivals.join(names, f"seller_{side}")
    sides = (
        F.struct(
            F.col(f"name_{side}").alias("name"), F.col(f"{side}_cheaper").alias("wins")
        )
        for side in "ab"
    )
    first, second = (F.col("sides")[index] for index in (0, 1))
    return (
        rivals.withColumn("sides", F.sort_array(F.array(*sides)))
        .select(
            first["name"], second["name"], "n_shared", first["wins"], second["wins"]
        )
        .toDF("seller_a", "seller_b", *_pair_count_increments())
    )


def _wide_seller_pairs(
    regular_listings: DataFrame, popular_listings: DataFrame
) -> DataFrame:
    """Return each product's unique seller pairs in which ``seller_a`` is not narrow.

    Products with few sellers produce few pairs, so they skip tiling and their narrow-narrow pairs
    are filtered out after the join. Both join inputs are then identical and reuse one shuffle.
    """
    regular_listings = regular_listings.repartition(
        shuffle_partitions(regular_listings.sparkSession), "product"
    )
    regular_pairs = _add_side_suffix(regular_listings, "a", "product").join(
        _add_side_suffix(regular_listings, "b", "product"), "product"
    )
    popular_pairs = _join_seller_pairs(
        popular_listings.filter(~F.col("is_narrow")), popular_listings, "product"
    )
    sort_key_a, sort_key_b = (
        F.struct(f"is_narrow_{side}", f"seller_{side}") for side in "ab"
    )
    both_narrow = F.col("is_narrow_a") & F.col("is_narrow_b")
    return regular_pairs.unionByName(popular_pairs).filter(
        (sort_key_a < sort_key_b) & ~both_narrow
    )


def _join_seller_pairs(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    sides = _add_side_suffix(left_df, "a", join_key), _add_side_suffix(
        right_df, "b", join_key
    )
    return tiled_join(*sides, [join_key], left_id="seller_a", right_id="seller_b")


def _add_side_suffix(df: DataFrame, side: str, join_key: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{side}" for c in df.columns if c != join_key}
    )


def _multi_seller_listings(offers: DataFrame) -> DataFrame:
    """Return seller prices for products with multiple sellers.

    ``crowd`` is the product's seller count and ``product`` is a numeric surrogate key.
    """
    offers = valid_offers(offers)
    hot_keys = find_hot_keys(offers, ["uniq_id"])
    regular_offers, hot_offers = (
        hot_keys.separate(offers) if hot_keys else (offers, offers.limit(0))
    )
    # Partitioning by product lets counts pre-aggregate before the shuffle and improves compression.
    prices = seller_prices(regular_offers.repartition("uniq_id")).unionByName(
        seller_prices(hot_offers)
    )
    prices = _materialize_with_ids(prices.drop("n_offers"), "listing")
    seller_counts = (
        prices.groupBy("uniq_id")
        .agg(F.count("*").alias("crowd"), F.min("listing").alias("product"))
        .filter(F.col("crowd") > 1)
    )
    listings = lookup_join(
        prices, seller_counts, ["uniq_id"], row_id="revendeur", hot=hot_keys
    )
    return materialize(listings.select("product", "crowd", "revendeur", "prix"))


def _materialize_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID to each row and materialize the result to keep the IDs stable."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def _pair_count_increments() -> dict[str, Column]:
    """Map each seller-pair count to the condition under which a product increments it."""
    price_a = F.col("prix_a")
    price_b = F.col("prix_b")
    return {
        "n_shared": price_a.isNotNull() & price_b.isNotNull(),
        "a_cheaper": price_a < price_b,
        "b_cheaper": price_b < price_a,
    }
