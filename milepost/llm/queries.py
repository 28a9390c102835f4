"""Corpus operators applied to stored tables, each exposed as ``query(spark, data_dir)``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.exact_dedup import find_duplicate_groups
from milepost.llm.extraction import (
    label_declared_articles,
    fit_extraction_model,
    extract_main_text,
)
from milepost.llm.language import fit_language_model, identify_language
from milepost.llm.neighbours import find_nearest_neighbours
from milepost.llm.packing import pack_pieces
from milepost.llm.piece_table import PieceModel
from milepost.llm.quality import QualityModel, fit_quality_model, quality_score
from milepost.llm.sentence_piece import encode
from milepost.llm.simhash import find_near_duplicate_groups
from milepost.llm.tokens import tokenize_documents
from milepost.llm.toxicity import ToxicityModel, fit_toxicity_model, predict_toxicity
from milepost.llm.training import is_held_out
from milepost.sources.tables import load_table

MIN_QUALITY = 0.7
TOXIC_GRADES = 3
QUERY_EVERY, N_NEIGHBOURS = 20, 20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2

# DuckDB SQL equivalent of exact_duplicates.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                   'abcdefghijklmnopqrstuvwxyz') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = PieceModel(_resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    n_ids = F.size("ids").cast("long").alias("n_ids")
    return encode(docs, model, verify=True).select("doc_id", "ids", n_ids, "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its probability of being labelled high quality."""
    score = quality_score(train_quality_model(spark, data_dir))
    return (
        load_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and probability of being toxic."""
    prediction = predict_toxicity(train_toxicity_model(spark, data_dir))
    return (
        load_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), prediction.alias("rating"))
        .select(
            "doc_id", "held_out", "rating.*", (F.col("rating.grade") > 0).alias("toxic")
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its position in a packed training sequence."""
    return build_packing_plan(load_table(spark, data_dir, "documents"), tokenizer_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that declare their article."""
    pages = load_table(spark, data_dir, "pages")
    text = extract_main_text(fit_extraction_model(label_declared_articles(pages)))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = load_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the spans of all detected languages."""
    docs = load_table(spark, data_dir, "documents")
    prediction = identify_language(fit_language_model(docs.filter(~is_held_out())))
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    groups = find_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).drop(
        "kept"
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the stored labels, with ``n_chars`` as the only metadata."""
    docs = load_table(spark, data_dir, "documents")
    return fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality"), metadata=["n_chars"]
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the stored labels."""
    docs = load_table(spark, data_dir, "documents")
    return fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic"), TOXIC_GRADES
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    pieces = tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
