"""Turn raw documents into packed training sequences: filter by quality, deduplicate, mask secrets, and pack.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve the input
columns, including extra columns of any name. Every stage processes the full text without truncation and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pestle.llm.exact_dedup import drop_exact_duplicates
from pestle.llm.jaccard_join import JaccardJoin
from pestle.llm.packing import pack_pieces
from pestle.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    fit_quality_classifier,
    read_table,
    tokenize_into_pieces,
)
from pestle.llm.secret_scan import SecretScanner
from pestle.llm.steps import passing_steps


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the compression classifier (threshold inclusive), or all rows if there are no labels.

    Only the text is scored, so duplicate rows get the same result and ids may be null. Null text is scored as empty.
    """
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(
        docs, QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep exactly one row with the smallest id, nulls last.

    Null and empty texts count as duplicates of each other. Rows with the same id but different text are both kept.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id, nulls last.

    Rows with null or blank text never match as near-duplicates, so they are always kept.
    """
    return JaccardJoin().drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every row and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates and rows with a null id. Null text stays null.
    """
    masked_df = SecretScanner().redact(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence.

    Null or empty text yields one chunk with only the EOS token, and long text is split without truncation. Duplicate
    rows and rows with a null id each get their own chunks. Chunks of equal length are packed in read order.
    """
    return pack_pieces(tokenize_into_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to the shared directory and deleted once the next stage's output is written.
    Only the packed chunks remain, so no unmasked intermediate text is left behind.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with passing_steps(spark) as checkpoint:
            return checkpoint(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
