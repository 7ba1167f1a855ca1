"""Entry points that run each operator with its production settings, given a Spark session and an input folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    size,
    sort_array,
)

from pestle.llm import merge_dropout
from pestle.llm.collocations import CollocationMiner, get_top_phrases
from pestle.llm.exact_dedup import group_exact_duplicates
from pestle.llm.jaccard_join import JaccardJoin
from pestle.llm.language_id import LanguageIdentifier
from pestle.llm.license_scan import scan_licenses
from pestle.llm.lm_scoring import score_texts
from pestle.llm.max_score import quantise, top_k
from pestle.llm.packing import pack_pieces
from pestle.llm.quality import CompressionClassifier
from pestle.llm.tokenization import tokenize_and_split, resolve_tokenizer_path
from pestle.llm.toxicity import ToxicityClassifier

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PHRASES_PER_LANGUAGE = 2000
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Folds are (remainder, divisor) pairs. A document is held out of training if crc32(doc_id) % divisor == remainder.
QUALITY_FOLD = 0, 5
TOXICITY_FOLD = 1, 3
LANGUAGE_MODEL_FOLD = 0, 10
LANGUAGE_ID_FOLD = 1, 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(remainder: int, divisor: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % divisor)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .where(~_is_held_out(*fold))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, fold: tuple[int, int], threshold: float, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(*fold), "score", predicted, detail_col)


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> CompressionClassifier:
    """Fit the quality classifier on ``docs`` using the labels in ``folder``, excluding the 20% held-out fold."""
    return CompressionClassifier.fit(
        docs, _read_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for packing, each with its token ``ids`` and their checksum ``ids_crc32``."""
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        fit_quality_classifier(spark, docs, folder).score(docs),
        QUALITY_FOLD,
        QUALITY_THRESHOLD,
        "margin",
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product of each embedding whose id is divisible by 50, quantised to 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base license labels (phrases), all labels (phrases and templates) and max containment."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences. Return their positions, with a checksum instead of token ids."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, with the labelled examples that contributed to the score."""
    docs = read_table(spark, folder, "documents")
    classifier = ToxicityClassifier.fit(
        docs, _read_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(
        classifier.score(docs), TOXICITY_FOLD, TOXICITY_THRESHOLD, "evidence"
    )


def score_with_language_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and bits per byte under models trained on 90% of the corpus."""
    held_out = _is_held_out(*LANGUAGE_MODEL_FOLD)
    scores = score_texts(read_table(spark, folder, "documents"), is_training=~held_out)
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id",
        held_out,
        *count_cols,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among those with the same text after whitespace normalization."""
    duplicate_groups = group_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def segment_with_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE dropout, and whether they decode to the original text."""
    model = merge_dropout.SentencePieceBpeModel(resolve_tokenizer_path(PIECE_MODEL))
    encoded = merge_dropout.encode(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_pieces"), "ids", "lossless"
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components, linking at Jaccard similarity >= 0.75 on five-word shingles."""
    components = JaccardJoin().components(read_table(spark, folder, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 phrases per language, with counts ``a`` (phrase), ``l``/``r`` (parts) and ``n`` (words)."""
    top_phrases = get_top_phrases(
        CollocationMiner().mine(read_table(spark, folder, "documents")),
        PHRASES_PER_LANGUAGE,
    )
    return top_phrases.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left AS l",
        "right AS r",
        "total AS n",
        "score",
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. Confident predictions are accepted."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(*LANGUAGE_ID_FOLD)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out, col("language").alias("lang_pred"), "score", "accepted"
    )
