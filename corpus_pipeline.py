"""Corpus pipeline: quality and toxicity filters, exact and near deduplication, sequence packing.

Each stage is a function ``(spark, docs, sf_dir)``. It processes the output of the previous stage
and reads only its model's training data from ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import queries
from milepost.llm.batches import text_or_empty
from milepost.llm.exact_dedup import find_duplicate_groups, text_digest
from milepost.llm.quality import quality_score
from milepost.llm.selection import filter_kept_documents
from milepost.llm.simhash import fingerprint, find_near_duplicate_groups
from milepost.llm.toxicity import predict_toxicity
from milepost.sources.scratch import materialize
from milepost.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by quality score. Null and empty texts are dropped; duplicates score the same."""
    return docs.filter(
        quality_score(queries.train_quality_model(spark, sf_dir)) >= queries.MIN_QUALITY
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose median toxicity grade is 0 (harmless), including null and empty texts."""
    return docs.filter(
        predict_toxicity(queries.train_toxicity_model(spark, sf_dir))["grade"] == 0
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null counts as empty."""
    return filter_kept_documents(
        docs, find_duplicate_groups(docs), digest=text_digest()
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate group. Texts without words form one group."""
    groups = find_near_duplicate_groups(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    simhash = fingerprint(text_or_empty(), queries.SHINGLE_WORDS)
    return filter_kept_documents(docs, groups, fingerprint=simhash)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a sequence. A null or empty text yields one end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents table, materializing the output of each.

    Every stage processes full texts and returns an empty result for empty input. All but the last
    preserve the input columns. Rows with duplicate ids are each evaluated on their own text.
    """
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
