"""Small test corpora and helpers for the text operators. All text is synthetic."""

import random
import re
import string

import duckdb

from pestle.runtime import create_local_df
from tests.support import assert_same_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "row_key",
    "size",
    "name",
    "spans",
    "ids",
    "length",
    "row",
    "document",
    "a.b",
)


def generate_text(seed, num_words, vocabulary=3000):
    """Generate text by sampling a fixed synthetic vocabulary with a skewed distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu shi on é ber na tur el zo pi".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    word_digits = (
        [n // 15**position % 15 for position in range(1 + (n > 14) + (n > 224))]
        for n in word_ids
    )
    return " ".join("".join(syllables[digit] for digit in word) for word in word_digits)


# Null IDs and texts, blank texts, duplicate rows, one ID with two texts, ties, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, None),
    (None, "a text without an id"),
    (4, "a text without an id"),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "one id"),
    (6, "with two texts"),
    (-7, "ÉCOLE İ \U0001f600 中文\u00a0x\u2003y \x00 \x0b\x0c\r\x1c\x85 ▁ \ufeff"),
    (2**62, "x"),
]


def documents(spark, rows, clashing=True):
    df = create_local_df(spark, rows, "doc_id long, text string")
    return (
        df.selectExpr(
            "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        )
        if clashing
        else df
    )


def make_documents_with_metadata(spark, rows):
    """Build a DataFrame from (id, text, language, source) rows, adding ``n_chars`` and all conflicting columns."""
    df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    names = (
        *CONFLICTING_COLUMN_NAMES,
        "phrase",
        "count",
        "language",
        "ticket",
        "copy",
        "tree",
        "index",
        "digest",
        "note",
    )
    return df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *[f"'extra' AS `{name}`" for name in names],
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def assert_matches_statement(df, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    expected = connection.sql(query)
    dtypes = [
        {"INTEGER": "int", "VARCHAR": "string"}.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, dtypes))
    assert_same_rows(df.collect(), expected.fetchall())


def get_holdout_predictions(spark, scores_df, folder, label_column):
    """Return the label, prediction and score of each labelled document in the holdout set."""
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    return (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .select(label_column, "predicted", "score")
        .collect()
    )
