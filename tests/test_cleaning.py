"""Test cleaning and unnesting of individual raw values. The malformed values are synthetic."""

from datetime import date

from shelfmark.operators import cleaning, unnesting
from shelfmark.schemas import CATEGORY_LEVELS
from tests.helpers import table, collect_tuples


def transform_cells(spark, transform, source_column, values, *columns):
    """Map each raw value to its output from ``transform``, which must return one row per record."""
    values = list(values)
    raw_df = table(
        spark,
        "catalog_raw",
        [{"uniq_id": "a", source_column: value} for value in values],
    )
    rows = collect_tuples(transform(raw_df), "record_no", *columns)
    assert len(rows) == len(values)
    return {values[row[0]]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_listed_price_requires_strict_decimal_format(spark):
    invalid_prices = [
        "£12",
        "£12.",
        "£1,299.00",
        "£3.00 - £5.00",
        " £3.42",
        "£3.42\n",
        "£-1.00",
        "£٣.٤",
    ]
    cases = {
        "£3.42": 3.42,
        "3.42£": 3.42,
        "££.99": 0.99,
        "£1299.00": 1299.0,
        None: None,
    }
    cases |= dict.fromkeys([*invalid_prices, "9" * 400 + ".0"])
    assert (
        transform_cells(spark, cleaning.clean_prices, "price", cases, "price") == cases
    )


def test_stock_is_split_on_any_whitespace(spark):
    cases = {
        "5 new": (5, "new"),
        " 2\xa0used": (2, "used"),
        "3 like new": (3, "like"),
        "7": (7, "no"),
        "5.9\nnew": (5, "new"),
        "many new": (None, "new"),
        " ": (0, "no"),
        None: (0, "no"),
    }
    source_column = "number_available_in_stock"
    columns = ("stock", "type_stock")
    assert (
        transform_cells(spark, cleaning.split_stock, source_column, cases, *columns)
        == cases
    )


def test_rating_accepts_any_finite_decimal(spark):
    cases = {"4.9 out of 5 stars": 4.9, "7 stars": 7.0, "-1e1": -10.0, None: None}
    cases |= dict.fromkeys(
        ["nan stars", "Infinity", "1e999", "4d", "0x1p3", "4,5 sur 5", "none"]
    )
    column = "average_review_rating"
    assert (
        transform_cells(spark, cleaning.extract_ratings, column, cases, column) == cases
    )


def test_counts_are_truncated_exactly_and_must_fit_64_bits(spark):
    cases = {
        "1,204": 1204,
        "\xa015 ": 15,
        "2.7": 2,
        "-2.7": -2,
        "-.5": 0,
        "+1.25e2": 125,
        "0." + "9" * 30: 0,
        "0" * 50 + "7": 7,
        "1e-999999999": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(
        ["9223372036854775808", "1e19", "1e999999999", "lots", "1 2", "", None]
    )
    column = "number_of_reviews"
    assert (
        transform_cells(spark, cleaning.clean_review_counts, column, cases, column)
        == cases
    )


def test_category_levels_preserve_whitespace_unless_trimmed(spark):
    source_column = "amazon_category_and_sub_category"
    cases = {
        "A > B": ("A ", " B", None, None, None),
        "A>>C": ("A", "", "C", None, None),
        "A>B>C>D>E>F": tuple("ABCDE"),
        None: (None,) * 5,
    }
    assert (
        transform_cells(
            spark, cleaning.split_categories, source_column, cases, *CATEGORY_LEVELS
        )
        == cases
    )
    raw_df = table(spark, "catalog_raw", [{source_column: "A > B\xa0"}])
    trimmed_df = cleaning.build_products(raw_df, trim=True)
    assert collect_tuples(trimmed_df, "categorie_1", "categorie_2") == [("A", "B")]


def test_only_five_review_scores_are_valid(spark):
    cases = {"T// 5.0 ": 5.0, "T//\n1.0\xa0": 1.0}
    cases |= dict.fromkeys(["T//0.0", "T//4.5", "T//5", "T//6.0", "T//5.00", "T"])
    assert (
        transform_cells(
            spark, unnesting.build_reviews, "customer_reviews", cases, "note"
        )
        == cases
    )


def test_review_dates_require_source_month_spellings(spark):
    months = "Jan. Feb. Mar. April May Jun. July Aug. Sept. Oct. Nov. Dec.".split()
    dates = {
        f"1 {month} 2015": date(2015, number, 1)
        for number, month in enumerate(months, 1)
    }
    dates |= {
        " 09\xa0Sept.\n2015 online": date(2015, 9, 9),
        "29 Feb. 2016": date(2016, 2, 29),
    }
    dates |= dict.fromkeys(
        ["29 Feb. 2015", "6 Apr. 2014", "6 june 2014", "6 April", "May 6 2014"]
    )
    dates |= dict.fromkeys(
        ["6 May 14", "006 May 2014", "0 May 2014", "6 May 0000", "6 May 2014."]
    )
    cases = {f"T//5.0//{text}": expected for text, expected in dates.items()}
    actual = transform_cells(
        spark, unnesting.build_reviews, "customer_reviews", cases, "date_clean"
    )
    assert actual == cases


def test_review_fields_are_parsed_by_position(spark):
    cases = {
        "T ": ("T ", None, None, None, None),
        "T//5.0//d//me//see http://x.test": ("T", "me", "see http:", "x.test", None),
        "0//1//2//3//4///5//6//7//8//9": ("0", "3", "4", "/5", "8"),
    }
    columns = ("resume", "qui", "commentaire", "autre_1", "autre_4")
    assert (
        transform_cells(
            spark, unnesting.build_reviews, "customer_reviews", cases, *columns
        )
        == cases
    )


def test_offer_seller_and_price_are_parsed_from_first_two_values(spark):
    cases = {
        '{"seller"=>{"n"=>"Beta, Ltd", "p"=>"£1,012.50"}}': ("Beta, Ltd", 1012.5),
        '{"seller"=>[{"n"=>"Shop [UK]", "p"=>"£12", "x"=>"3"}]}': ("Shop [UK", 12.0),
        '{"seller"=>{"n"=>"A=>B", "p"=>"free"}}': ("A", None),
        '{"seller"=>{"n"=>""}}': ("", None),
        "junk": (None, None),
    }
    assert (
        transform_cells(
            spark, unnesting.build_offers, "sellers", cases, "revendeur", "prix"
        )
        == cases
    )


def test_record_without_id_yields_only_offers(spark):
    list_fields = {
        "customer_reviews": "a",
        "customer_questions_and_answers": "a",
        "sellers": "a",
    }
    raw_df = table(spark, "catalog_raw", [list_fields, {"uniq_id": "no lists"}])
    builders = (
        unnesting.build_reviews,
        unnesting.build_questions,
        unnesting.build_offers,
    )
    assert [build(raw_df).count() for build in builders] == [0, 0, 1]


def test_concatenating_exploded_questions_restores_raw_value(spark):
    values = ["a // b | c", "|a||b|", "", "|".join(map(str, range(5000)))]
    rows = [
        {"uniq_id": "a", "customer_questions_and_answers": value} for value in values
    ]
    question_rows = sorted(
        collect_tuples(unnesting.build_questions(table(spark, "catalog_raw", rows)))
    )
    for record_no, value in enumerate(values):
        assert (
            "|".join(row[-1] for row in question_rows if row[0] == record_no) == value
        )


def test_unnested_text_can_be_trimmed(spark):
    list_fields = {
        "customer_reviews": " T // 5.0 ",
        "customer_questions_and_answers": " Q // A\n",
    }
    raw_df = table(spark, "catalog_raw", [{"uniq_id": "a", **list_fields}])
    assert collect_tuples(
        unnesting.build_reviews(raw_df, trim=True), "resume", "note"
    ) == [("T", 5.0)]
    assert collect_tuples(
        unnesting.build_questions(raw_df, trim=True), "conversation"
    ) == [("Q // A",)]
