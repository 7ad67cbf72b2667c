"""Schemas of the catalog tables."""

from collections.abc import Mapping

# The text columns of a scraped export.
RAW_COLUMNS = (
    "uniq_id",
    "product_name",
    "manufacturer",
    "price",
    "number_available_in_stock",
    "number_of_reviews",
    "number_of_answered_questions",
    "average_review_rating",
    "amazon_category_and_sub_category",
    "customers_who_bought_this_item_also_bought",
    "description",
    "product_information",
    "product_description",
    "items_customers_buy_after_viewing_this_item",
    "customer_questions_and_answers",
    "customer_reviews",
    "sellers",
)

CATEGORY_LEVELS = tuple(f"categorie_{level}" for level in range(1, 6))

# The review body column, followed by overflow columns for bodies containing the "//" delimiter.
BODY_PIECES = ("commentaire", *(f"autre_{index}" for index in range(1, 5)))

# The fields of a product record and their types.
PRODUCT_FIELDS = {
    "uniq_id": "string",
    "product_name": "string",
    "manufacturer": "string",
    "price": "double",
    "number_of_reviews": "bigint",
    "number_of_answered_questions": "bigint",
    "average_review_rating": "double",
    "customers_who_bought_this_item_also_bought": "string",
    "description": "string",
    "product_information": "string",
    "product_description": "string",
    "items_customers_buy_after_viewing_this_item": "string",
    "customer_reviews": "string",
    "stock": "bigint",
    "type_stock": "string",
    **dict.fromkeys(CATEGORY_LEVELS, "string"),
}

# The four stored tables and their id columns.
TABLE_IDS = {
    "produits": "id_prod",
    "reviews": "review_id",
    "questions": "question_id",
    "vendeurs": "offer_id",
}

# The three child tables and the column that holds a row's position in its product's list.
LIST_POSITIONS = {
    "reviews": "num_review",
    "questions": "num_echange",
    "vendeurs": "num_offre",
}

_LOGGED_CALL_COLUMNS = {
    "sent_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "route": "string",
    "id_prod": "bigint",
}

TABLE_COLUMNS = {
    "catalog_files": {
        "file_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
    "catalog_raw": {"record_no": "bigint", **dict.fromkeys(RAW_COLUMNS, "string")},
    "produits": {"id_prod": "bigint", **PRODUCT_FIELDS},
    "reviews": {
        "review_id": "bigint",
        "uniq_id": "string",
        "num_review": "int",
        "resume": "string",
        "note": "double",
        "qui": "string",
        **dict.fromkeys(BODY_PIECES, "string"),
        "date_clean": "date",
    },
    "questions": {
        "question_id": "bigint",
        "uniq_id": "string",
        "num_echange": "int",
        "conversation": "string",
    },
    "vendeurs": {
        "offer_id": "bigint",
        "revendeur": "string",
        "prix": "double",
        "uniq_id": "string",
        "num_offre": "int",
    },
    "product_edits": {"edit_id": "bigint", **_LOGGED_CALL_COLUMNS, "body": "string"},
    "api_reads": {
        "request_id": "bigint",
        **_LOGGED_CALL_COLUMNS,
        **dict.fromkeys(
            ("uniq_id", "mini", "maxi", "ecart", "nb", "mot", "date_comm"), "string"
        ),
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
