"""Exact deduplication with a three-stage salted aggregation to avoid skew from large groups.

1. Partial aggregation reduces each input partition to one row per text and salt.
2. Rows with the same text and salt are merged across partitions.
3. The per-salt results are combined into one result per text.

Every stage groups by the full text as well as its digest, so hash collisions never merge distinct
texts. Only built-in functions are used.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SALTS = 16
# Consecutive ids tend to share an input partition, so a common salt allows map-side aggregation.
IDS_PER_RUN = 1024


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def text_digest() -> Column:
    """Return the default ``digest`` that ``find_duplicate_groups`` computes for ``text``."""
    return sha256(ascii_lower(F.coalesce("text", F.lit(""))))


def find_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each ``doc_id, text`` row.

    Documents are grouped by normalised text, and the largest id in each group is kept. Null text is
    treated as empty, and texts are compared in full regardless of length. Repeated rows count
    towards the group size and are all returned. Rows with a null id also count, but are never
    marked as kept. Other columns are ignored, and empty input produces an empty result.

    Using about sqrt(n) salts for n rows keeps both the list of ids per salt and the list of salts
    per text short.
    """
    n_salts = max(MIN_SALTS, math.isqrt(docs.count()))
    salted = (
        docs.select("doc_id", normalise(F.coalesce("text", F.lit(""))).alias("content"))
        .groupBy(
            digest(F.col("content")).alias("digest"),
            F.pmod(
                F.xxhash64(F.expr(f"doc_id div {IDS_PER_RUN}")), F.lit(n_salts)
            ).alias("salt"),
            "content",
        )
        .agg(F.collect_list(F.struct("doc_id"))["doc_id"].alias("members"))
        .withColumn(
            "winner", F.struct("digest", "salt", F.array_max("members").alias("doc_id"))
        )
    )
    group_stats = (
        salted.groupBy("digest", "content")
        .agg(
            F.max("winner.doc_id").alias("keep_id"),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("winner").alias("winners"),
        )
        .select(F.explode("winners").alias("winner"), "keep_id", "group_size")
    )
    return (
        salted.join(group_stats, "winner")
        .withColumn("doc_id", F.explode("members"))
        .withColumn(
            "kept", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
        )
        .select("doc_id", "keep_id", "group_size", "kept", "winner.digest")
    )
