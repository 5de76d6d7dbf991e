"""Small corpora, all made up for the tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators also use for intermediate columns.
COLLIDING_COLUMN_NAMES = """
    words hash key score label count size row content document line fingerprint item kept host
    payload digest _right_doc_id _salt listed
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "É  é\u00a0👍\x1c\x85İ",
    "a\x00b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of random lowercase words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_column: str = "source"
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, extra_column]) rows and add the colliding columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), extra_column: pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    )


def make_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a pages DataFrame from (page_id, url[, html]) rows."""
    column_mapping = {"doc_id": "page_id", "text": "url"}
    return documents(spark, rows, "html").withColumnsRenamed(column_mapping)


def make_labels_df(
    spark: SparkSession, label_column: str, rows: list[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with null, empty, unusual and very long texts, a duplicate and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(9001, 60_000), generate_text(9002, 70)],
            start=first_id,
        )
    )
    return [*rows, rows[-1], (None, generate_text(9003, 70))]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sort_rows(records) -> list[tuple]:
    """Sort records with nulls first, matching the order of the `rows` helper."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
