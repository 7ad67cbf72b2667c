"""Test type coercion and validation of product records. The malformed bodies are synthetic."""

import json
import random

from shelfmark.operators.records import conform_bodies, conform_products
from shelfmark.schemas import PRODUCT_FIELDS
from tests.helpers import make_dataframe, collect_tuples


def conform(spark, bodies):
    """Map each JSON body to its invalid field names and non-null parsed fields."""
    conformed_df = conform_bodies(
        make_dataframe(spark, "body string", [(body,) for body in bodies])
    )
    return {
        row.body: (
            row.invalid_fields,
            {f: row[f] for f in PRODUCT_FIELDS if row[f] is not None},
        )
        for row in conformed_df.collect()
    }


def test_coerces_between_strings_and_numbers(spark):
    cases = {
        '{"uniq_id": 1.50, "product_name": -1E+3}': {
            "uniq_id": "1.50",
            "product_name": "-1E+3",
        },
        '{"uniq_id": "true", "product_name": "[1]"}': {
            "uniq_id": "true",
            "product_name": "[1]",
        },
        '{"uniq_id": "", "type_stock": "=\\"7\\":\\n"}': {
            "uniq_id": "",
            "type_stock": '="7":\n',
        },
        '{"price": "2.5e0", "stock": -2.7}': {"price": 2.5, "stock": -2},
        '{"stock": 1.9999999999999999999e0}': {"stock": 1},
        '{"stock": -0.0090071992547409939e18}': {"stock": -9007199254740993},
        '{"stock": 9007199254740993}': {"stock": 9007199254740993},
        ' {"Price": 1, "meta": {"price": 2}, "closing": 3, "stock": null}\n': {},
        '{"price": 1, "price": 2}': {"price": 2.0},
        "{}": {},
    }
    assert conform(spark, cases) == {
        body: ("", fields) for body, fields in cases.items()
    }


def test_invalid_value_does_not_affect_other_fields(spark):
    cases = {
        '{"stock": "", "price": "1,5", "uniq_id": "a"}': (
            "price,stock",
            {"uniq_id": "a"},
        ),
        '{"uniq_id": true, "type_stock": {}, "stock": [1]}': (
            "stock,type_stock,uniq_id",
            {},
        ),
        '{"price": 1e999, "stock": 9223372036854775808}': ("price,stock", {}),
        '{"price": " 1", "stock": "NaN"}': ("price,stock", {}),
    }
    assert conform(spark, cases) == cases


def test_body_must_be_single_json_object(spark):
    bodies = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"stock": 1}]',
        '{"stock": 1',
        "{'stock': 1}",
    ]
    bodies += [
        '{"stock": 01}',
        "{1: 2}",
        '{"stock": 1,}',
        '{"stock": NaN}',
        '{"a": "\n"}',
    ]
    bodies += [
        '{"stock": 1} x',
        "{}{}",
        "{},{}",
        '{},{"closing": true}]}',
        '{}],"items":[{}',
    ]
    assert conform(spark, bodies) == dict.fromkeys(bodies, ("body", {}))


def test_parsing_fuzzed_bodies_matches_python_json_module(spark):
    def get_expected_result(body):
        try:
            record = json.loads(body, parse_int=str, parse_float=str)
        except ValueError:
            return "body", {}
        if not isinstance(record, dict):
            return "body", {}
        value = record.get("uniq_id")
        if value is None:
            return "", {}
        return ("", {"uniq_id": value}) if isinstance(value, str) else ("uniq_id", {})

    rng = random.Random(0)
    valid_bodies = [
        '{"a": [1, {"b": "\\"2"}], "uniq_id": -10.50e1}',
        '{"uniq_id": "x\\\\ 1", "c": true}',
    ]
    bodies = set()
    for _ in range(4000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            inserted = rng.choice([*'{}[]",:\\0.e- ', ""])
            n_removed = rng.randint(0, 2)
            body = body[:offset] + inserted + body[offset + n_removed :]
        bodies.add(body)
    assert conform(spark, bodies) == {
        body: get_expected_result(body) for body in bodies
    }


def test_dataframe_columns_follow_json_coercion_rules(spark):
    schema = "line int, uniq_id bigint, price string, stock double, type_stock boolean, x string"
    rows = [(1, 7, "2.5", 3.9, None, "a"), (2, None, "abc", 1e10, True, "b")]
    records_df = make_dataframe(spark, schema, rows)
    conformed_df = conform_products(records_df, keep=["line"])
    assert conformed_df.dtypes == [
        ("line", "int"),
        ("invalid_fields", "string"),
        *PRODUCT_FIELDS.items(),
    ]
    assert collect_tuples(
        conformed_df, "invalid_fields", "uniq_id", "price", "stock"
    ) == [
        ("", "7", 2.5, 3),
        ("price,type_stock", None, None, 10**10),
    ]
