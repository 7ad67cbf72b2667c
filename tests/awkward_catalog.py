"""Generate a small catalog dataset covering the edge cases its schemas allow.

All data is synthetic, including the deliberately malformed cells, request bodies and files.
Values are sampled from short lists to produce many ties, duplicates and nulls, and each table
is skewed so that one hot key holds about a third of the rows.
"""

import csv
import datetime
import io
import json
import random

from shelfmark.jobs.querying import FEATURED_PRODUCT
from shelfmark.schemas import CATEGORY_LEVELS, RAW_COLUMNS
from tests.helpers import at

IDS = [f"p{number}" for number in range(36)] + [
    "P1",
    "p1 ",
    "",
    "é",
    "～",
    "\U0001f388",
]
MANUFACTURERS = [
    "Acme",
    "ACME",
    " acme\xa0",
    "Ac me",
    "Ac\t me",
    "Élan",
    "élan",
    " ",
    "",
    None,
]
SELLERS = [
    "Alpha",
    "ALPHA",
    "Beta, Ltd",
    "Gamma",
    "Delta [UK]",
    "Épée",
    "Zed",
    " ",
    "",
    None,
]
LEVELS = ["Toys ", " Toys", "toys", "Games\xa0", "A > B", "A", "B", " ", "", None]
PRICES = [
    None,
    0.0,
    -0.0,
    -1.25,
    0.04,
    1.0,
    4.02,
    4.06,
    10.0,
    10.25,
    19.25,
    19.26,
    30.0,
    1012.5,
]
WORDS = "wooden Truck battery red tin déjà 軽い 7cm What's 100% a_b \\ \U0001f388 poor fine".split()
AUTHORS = [
    " By Ann ",
    "By Ann",
    "\nBy Bo\xa0",
    "By Cy",
    "by cy",
    "By Di",
    "By Ed",
    " ",
    "",
    None,
]
NUMBERS = ["", " 3\xa0", *"7 1,204 2.7 -2.7 +.5 5. 1e3 1e30 1e999 nan 1d".split()]
LISTED_PRICES = ["£3.42", "££.99£", "£12", "£1,299.00", " £3.42", "£3.42\n", "٣.٤"]
OFFER_PRICES = ["£1,012.50", "£12", "4.02", "£4.06", "-1e1", "free", "1 2", "Infinity"]
REQUESTED_DAYS = ["2022-12-27", "2022-12-26 ", "2022-02-30", None]
DATES = [
    "6 April 2022",
    "09\xa0Sept.\n2021 x",
    "31 Feb. 2020",
    "6 June 2022",
    "6 May 22",
    "1",
    "",
]
JSON_VALUES = [
    None,
    0,
    0.0,
    "",
    " ",
    "0",
    2,
    2.5,
    "2.50",
    -3,
    "x",
    "y" * 70,
    True,
    [1],
    {"a": 1},
]
SEARCHES = [
    "",
    "%",
    "_",
    "t_n",
    "red%tin",
    "%a%e%",
    "\\",
    "(?",
    "100%",
    "wooden Truck",
    "軽",
    None,
]


def generate_edge_case_tables(seed):
    """Generate rows for each of the eight tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "catalog_raw": [
            {"record_no": 3 * number, **generator.raw_record()} for number in range(50)
        ],
        "catalog_files": [
            {"arrived_at": at(0), "content": generator.csv_file()} for _ in range(10)
        ],
        "produits": [
            {"id_prod": 2 * number, **generator.product()} for number in range(90)
        ],
        "reviews": [generator.review() for _ in range(500)],
        "questions": [generator.question() for _ in range(80)],
        "vendeurs": [generator.offer() for _ in range(260)],
        "product_edits": generator.log(
            [{"edit_id": n, **generator.edit()} for n in range(300)]
        ),
        "api_reads": generator.log(
            [{"request_id": n, **generator.read()} for n in range(400)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def some(self, make_item, separator, max_items=4):
        return separator.join(make_item() for _ in range(self.randint(0, max_items)))

    def text(self, max_words=6):
        return self.some(
            lambda: self.choice(WORDS),
            self.choice([" ", " ", "\n", ",\u2003"]),
            max_words,
        )

    def product_id(self):
        return self.skewed(FEATURED_PRODUCT, IDS)

    def links(self):
        prefixes = ["http://shop.example/p/", "", "/ "]
        return self.maybe(
            self.some(lambda: self.choice(prefixes) + self.product_id(), " | ", 3)
        )

    def packed_review(self):
        score = self.choice([" 5.0 ", "1.0\xa0", "3.0", "4.5", "5", ""])
        fields = [
            self.text(),
            score,
            self.choice(DATES),
            *(self.text(2) for _ in range(8)),
        ]
        return "//".join(fields[: self.randint(1, 11)])

    def packed_offer(self):
        price = self.choice(OFFER_PRICES)
        offer = f'{{"name"=>"{self.choice(SELLERS)}", "price"=>"{price}"}}'
        return self.choice([offer, offer, offer, "junk}", '{"name"=>"A=>B"}'])

    def raw_record(self):
        cells = {
            "uniq_id": self.product_id(),
            "product_name": self.text() + self.choice(["", ' 5"']),
            "manufacturer": self.choice([*MANUFACTURERS, "N/A"]),
            "price": self.choice(LISTED_PRICES),
            "number_available_in_stock": self.choice(NUMBERS)
            + self.choice(["", "\xa0a", " b c"]),
            "number_of_reviews": self.choice(NUMBERS),
            "number_of_answered_questions": self.choice(NUMBERS),
            "average_review_rating": self.choice(NUMBERS) + " out of 5 stars",
            "amazon_category_and_sub_category": self.some(
                lambda: self.choice(LEVELS[:-1]), ">", 7
            ),
            "customer_questions_and_answers": self.some(self.text, "|"),
            "customer_reviews": self.some(self.packed_review, "|"),
            "sellers": '{"seller"=>[' + self.some(self.packed_offer, ", ") + "]}",
        }
        return {name: self.maybe(cell) for name, cell in cells.items()}

    def csv_file(self):
        header = self.sample(
            [*RAW_COLUMNS, "crawl_note", "price"], self.randint(15, 19)
        )
        content = io.StringIO()
        line_end = self.choice(["\n", "\r\n", "\n\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(content, lineterminator=line_end, quoting=quoting)
        writer.writerow(header)
        for _ in range(self.randint(0, 6)):
            cells = [*map(self.raw_record().get, header), "surplus"]
            writer.writerow(cells[: self.choice([-1, -1, -1, 3, None])])
        return (
            self.choice(["", "\ufeff"])
            + content.getvalue()
            + self.choice(["", 'p1,"cut\n""'])
        )

    def product(self):
        name_words = self.sample(WORDS[:7], self.randint(4, 7)) + self.choice(
            [[], list("abcdefghij")]
        )
        return {
            "uniq_id": self.maybe(self.product_id()),
            "product_name": self.maybe(" ".join(name_words)),
            "manufacturer": self.skewed("Acme", MANUFACTURERS),
            "price": self.skewed(19.25, PRICES),
            "number_of_reviews": self.maybe(self.randint(0, 8)),
            "description": self.maybe(self.text()),
            "customers_who_bought_this_item_also_bought": self.links(),
            "items_customers_buy_after_viewing_this_item": self.links(),
            "stock": self.choice([None, -1, 0, 2, 7, 7]),
            "type_stock": self.choice(["new", "no", "", None]),
            **{level: self.skewed("Toys ", LEVELS) for level in CATEGORY_LEVELS},
        }

    def review(self):
        age_days = self.skewed(0, [1, 2, 3, 4, 27, 28, 29, 30, 31, 32, 33, 90, 400])
        duplicate_comment = (
            self.choice(["Bought it twice. ", "BOUGHT\xa0it  twice.\n"]) * 5
        )
        return {
            "uniq_id": self.product_id(),
            "num_review": self.randint(0, 12),
            "resume": self.text(2),
            "note": self.skewed(5.0, [None, 1.0, 2.0, 3.0, 4.0]),
            "qui": self.skewed("By A Shopper", AUTHORS),
            "commentaire": self.maybe(self.skewed(duplicate_comment, [self.text()])),
            "autre_1": self.choice([None, "", "x.test "]),
            "autre_3": self.choice([None, None, " "]),
            "date_clean": self.maybe(
                datetime.date(2022, 12, 28) - datetime.timedelta(age_days)
            ),
        }

    def question(self):
        return {
            "uniq_id": self.product_id(),
            "num_echange": self.randint(0, 3),
            "conversation": self.some(self.text, self.choice(["//", " //\xa0"]), 3),
        }

    def offer(self):
        return {
            "uniq_id": self.maybe(self.product_id()),
            "num_offre": self.randint(0, 3),
            "revendeur": self.skewed("Alpha", SELLERS),
            "prix": self.choice(PRICES),
        }

    def call(self):
        sent_minute = self.skewed(600, [*range(0, 900, 30), 601, 1440, 2040, 2041])
        return {
            "sent_at": at(sent_minute),
            "logged_at": at(sent_minute + self.choice([0, 10, 11, 4000])),
            "id_prod": self.maybe(self.skewed(100, range(40))),
        }

    def edit(self):
        request = self.call()
        routes = ["update"] * 8 + ["add", "merge"]
        if request["id_prod"] != 100 or request["sent_at"] > at(800):
            routes += ["delete", "delete"]
        keys = ["price", "stock", "product_name", "uniq_id", "type_stock", "Price"]
        body = {
            key: self.choice(JSON_VALUES)
            for key in self.sample(keys, self.randint(0, 2))
        }
        if self.random() < 0.4:
            body["price"] = self.choice(PRICES)
        body_json = json.dumps(body)
        bodies = [body_json] * 15 + [
            None,
            "",
            "null",
            f"[{body_json}]",
            body_json[:-1],
            body_json + "}",
        ]
        return {**request, "route": self.choice(routes), "body": self.choice(bodies)}

    def read(self):
        bounds = ["-2", "0", "-0", "4.06", "10", "19.25", "2000", "1e3", ".5", "", None]
        routes = ["offers", "price_range", "spread", "search"] * 2
        return {
            **self.call(),
            "route": self.choice(
                [*routes, "product", "product", "reviews", "manufacturers", "?"]
            ),
            "uniq_id": self.maybe(self.product_id()),
            "mini": self.skewed("0", bounds),
            "maxi": self.skewed("19.25", bounds),
            "ecart": self.choice([*bounds, "20.5", "30", "1012.5"]),
            "nb": self.choice(
                [None, None, "0", "1", "03", "25", "999999999", "1234567890", "-1"]
            ),
            "mot": self.skewed("battery", SEARCHES),
            "date_comm": self.skewed("2022-12-28", REQUESTED_DAYS),
        }

    def log(self, requests):
        """Return the requests in random order, with some duplicated and one duplicated many times."""
        with_duplicates = (
            requests + self.sample(requests, 30) + [self.choice(requests)] * 60
        )
        return self.sample(with_duplicates, len(with_duplicates))
