"""End-to-end tests on a CSV export of four synthetic products, with hand-computed results."""

import csv
import json
from datetime import date

import pytest
from pyspark.errors import ParseException

from shelfmark import cli
from shelfmark.jobs import editing, loading, querying, streams
from shelfmark.schemas import RAW_COLUMNS
from shelfmark.sources.tables import read_store
from tests.helpers import collect_tuples


def format_sellers(*offers):
    entries = ", ".join(
        f'{{"name"=>"{name}", "price"=>"£{price}"}}' for name, price in offers
    )
    return (
        f'{{"seller"=>[{entries}]}}' if len(offers) > 1 else f'{{"seller"=>{entries}}}'
    )


EXPORT = [
    {
        "uniq_id": "a1",
        "product_name": "Steam Engine",
        "manufacturer": "Acme",
        "price": "£10.25",
        "number_available_in_stock": "5\xa0new",
        "amazon_category_and_sub_category": "Hobbies > Trains > Rail > Engines > Steam",
        "description": 'A 6" model,\nboxed',
        "customer_questions_and_answers": "Is it metal? // Yes | Is a battery included? // No",
        "customer_reviews": (
            "Great // 5.0 // 6 April 2014 // By Sam // Runs well "
            "| Meh // 3.0 // 31 Feb. 2014 // By Kim // a // b // c // d // e"
        ),
        "sellers": format_sellers(("Alpha", "9.99"), ("Beta, Ltd", "1,012.50")),
    },
    {
        "uniq_id": "a2",
        "product_name": "Track Pack",
        "manufacturer": "Acme",
        "price": "£10.34",
        "number_available_in_stock": "2 used",
        "amazon_category_and_sub_category": "Hobbies > Trains",
        "customer_questions_and_answers": "Battery size? // AA",
        "customer_reviews": "Fine // 4.5 // 6 April 2014 // By Lee // OK",
        "sellers": format_sellers(("Alpha", "10.00")),
    },
    {
        "uniq_id": "a3",
        "product_name": "Kite",
        "manufacturer": "Breeze",
        "price": "£3.00 - £5.00",
        "amazon_category_and_sub_category": "Hobbies",
        "customer_reviews": "Title only",
        "sellers": format_sellers(("Alpha", "4.02"), ("Gamma", "4.06")),
    },
    {"uniq_id": "a4", "product_name": "Mystery Box"},
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    csv_dir, staging_dir, store_dir = (
        tmp_path_factory.mktemp(name) for name in ("csv", "loaded", "store")
    )
    with open(csv_dir / "toys.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, RAW_COLUMNS)
        writer.writeheader()
        writer.writerows(EXPORT)
    loading.load_csv_folder(spark, str(csv_dir), str(staging_dir))
    loading.publish_catalog(spark, str(staging_dir), str(store_dir))
    return str(store_dir)


def test_ids_are_assigned_in_source_order(spark, shop):
    store = read_store(spark, shop)
    ids = {
        name: sorted(collect_tuples(df, df.columns[0], "uniq_id"))
        for name, df in store.items()
    }
    assert ids == {
        "produits": list(enumerate(["a1", "a2", "a3", "a4"])),
        "reviews": list(enumerate(["a1", "a1", "a2", "a3"])),
        "questions": list(enumerate(["a1", "a1", "a2"])),
        "vendeurs": list(enumerate(["a1", "a1", "a2", "a3", "a3"])),
    }


def test_categories_are_counted_untrimmed(spark, shop):
    counts_df = querying.products_per_category(spark, shop)
    assert collect_tuples(counts_df) == [
        (1, 2, "Hobbies "),
        (2, 1, "Hobbies"),
        (3, 1, None),
    ]


def test_mean_price_skips_unpriced_products(spark, shop):
    assert collect_tuples(querying.top_manufacturers(spark, shop)) == [
        (1, "Acme", 2, pytest.approx(10.295)),
        (2, "Breeze", 1, None),
        (3, None, 1, None),
    ]


def test_price_range_sorts_before_rounding(spark, shop):
    products_df = querying.products_in_price_range(spark, shop, low=10.25, high=10.34)
    assert collect_tuples(products_df) == [
        (1, "Track Pack", 10.3, 2),
        (2, "Steam Engine", 10.3, 5),
    ]


def test_excludes_price_spreads_that_round_to_zero(spark, shop):
    spreads_df = querying.seller_price_spread(spark, shop, limit=None)
    assert collect_tuples(spreads_df) == [("a1", 10.0, 1012.5, 1002.5)]


@pytest.mark.parametrize(
    ("text", "products"),
    [
        ("battery", ["a1"]),
        ("_attery", ["a1", "a2"]),
        ("Is%? // Y", ["a1"]),
        ("", ["a1", "a1", "a2"]),
        (".*%", []),
        ("\\_", []),
        ("' OR ''='", []),
    ],
)
def test_search_supports_only_sql_like_wildcards(spark, shop, text, products):
    matches_df = querying.search_conversations(spark, shop, text=text)
    assert [row.uniq_id for row in matches_df.collect()] == products


def test_offers_are_sorted_by_price_descending(spark, shop):
    offers_df = querying.offers_for_product(spark, shop, product_id="a1")
    assert collect_tuples(offers_df) == [
        (1, 1012.5, "Beta, Ltd", "a1"),
        (2, 9.99, "Alpha", "a1"),
    ]
    assert querying.offers_for_product(spark, shop, product_id="A1").isEmpty()


def test_review_with_invalid_score_keeps_its_date(spark, shop):
    day = date(2014, 4, 6)
    assert set(collect_tuples(querying.reviews_on_date(spark, shop, day=day))) == {
        ("Great ", 5.0, day, " Runs well "),
        ("Fine ", None, day, " OK"),
    }


def test_bound_parameters_prevent_sql_injection(spark, shop):
    query = "SELECT product_name FROM produits WHERE uniq_id = :id;"
    assert collect_tuples(
        querying.run_sql(spark, shop, query=query, args={"id": "a3"})
    ) == [("Kite",)]
    assert querying.run_sql(
        spark, shop, query=query, args={"id": "' OR ''='"}
    ).isEmpty()


def test_run_sql_accepts_trailing_semicolon_and_comment(spark, shop):
    query = "SELECT count(*) FROM produits; -- all"
    assert collect_tuples(querying.run_sql(spark, shop, query=query)) == [(4,)]


@pytest.mark.parametrize(
    "query",
    [
        "INSERT OVERWRITE produits SELECT * FROM produits",
        "WITH one AS (SELECT 1) INSERT INTO produits SELECT * FROM produits",
        "FROM produits INSERT INTO produits SELECT *",
        "DROP VIEW produits;",
        "SELECT 1; DROP VIEW produits",
        "FROM produits -- ;\n INSERT INTO produits SELECT *;",
        "SELECT 1) UNION ALL (SELECT 2",
    ],
)
def test_run_sql_rejects_non_query_statements(spark, shop, query):
    with pytest.raises(ParseException):
        querying.run_sql(spark, shop, query=query)


def test_cli_prints_result(shop, capsys):
    cli.main(["products_in_price_range", shop, "--high", "10.3", "--limit", "all"])
    stdout = capsys.readouterr().out
    assert "Steam Engine" in stdout and "Track Pack" not in stdout


def test_cli_reports_missing_table_name(shop, capsys):
    with pytest.raises(SystemExit):
        cli.main(["apply_edit_log", shop])
    assert "no table product_edits" in capsys.readouterr().err


@pytest.mark.parametrize("job", [editing.apply_edit_log, streams.stream_product_edits])
def test_edit_jobs_accept_json_lines(spark, shop, tmp_path, job):
    edits = [
        {"edit_id": 1, "route": "update", "id_prod": 2, "body": {"price": 9.99}},
        {"edit_id": 2, "route": "delete", "id_prod": 3},
        {
            "edit_id": 3,
            "route": "add",
            "body": {"product_name": "Yo-yo", "price": "1.5"},
        },
    ]
    lines = (json.dumps({**edit, "sent_at": "2024-03-01T10:00:00"}) for edit in edits)
    (tmp_path / "product_edits.json").write_text("\n".join(lines))
    edited_df = job(spark, [shop, str(tmp_path)]).filter("id_prod >= 2")
    rows = sorted(collect_tuples(edited_df, "id_prod", "product_name", "price"))
    assert rows == [(2, "Kite", 9.99), (4, "Yo-yo", 1.5)]


def test_lookup_products_ignores_duplicate_and_unknown_ids(spark, shop):
    assert collect_tuples(
        editing.lookup_products(spark, shop, ids=[2, 2, 99]), "uniq_id"
    ) == [("a3",)]


def test_cli_saves_result(spark, shop, tmp_path):
    query = "SELECT revendeur FROM vendeurs WHERE prix > :low"
    save_args = ["--save", str(tmp_path / "result"), "--format", "json"]
    cli.main(["run_sql", shop, "--query", query, "--args", '{"low": 100}', *save_args])
    assert collect_tuples(spark.read.json(str(tmp_path / "result"))) == [("Beta, Ltd",)]
