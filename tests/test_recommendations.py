"""Test that recommendations match the model exactly and generate few unused candidates."""

from shelfmark.models.recommendations import recommend_products, review_history
from tests.helpers import count_plan_output_rows, table, collect_tuples


def test_popularity_fallback_applies_only_to_short_lists(spark):
    # Synthetic reviews: ten product lines, each with a base set and 15 add-ons bought with it.
    base_products = [f"{letter}-base" for letter in "abcdefghij"]
    history, expected = {"loner": ["oddity"]}, {"loner": base_products}
    for base_product in base_products:
        addons = [f"{base_product[0]}{n:02}" for n in range(15)]
        for addon in addons:
            history[f"fan of {addon}"] = [base_product, addon]
            expected[f"fan of {addon}"] = [other for other in addons if other != addon][
                :10
            ]
    history |= {"both": ["x", "y"], "one": ["x"]}
    expected |= {"both": base_products, "one": ["y", *base_products[:9]]}
    rows = [
        {"qui": author, "uniq_id": product}
        for author, products in history.items()
        for product in products
    ]

    recommendations_df = recommend_products(
        review_history(table(spark, "reviews", rows))
    )
    assert sorted(collect_tuples(recommendations_df)) == sorted(
        (author, *entry)
        for author, products in expected.items()
        for entry in enumerate(products, 1)
    )
    assert count_plan_output_rows(recommendations_df, "Join") < 11 * len(history)
