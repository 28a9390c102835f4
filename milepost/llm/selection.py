"""Filter documents using deduplication results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the kept documents with all columns, given a ``doc_id, kept`` decision per row.

    Most documents are kept, so the lookup holds only dropped or duplicated ids. The texts are not
    shuffled as long as that lookup is small. Rows with a null id are dropped.

    ``extra_keys`` disambiguates rows that share an id. It maps column names in ``decisions`` to
    the expressions that compute them from a document, which are evaluated only for those rows.
    Kept rows with the same id and extra keys are deduplicated, independently of input order.
    """
    join_keys = ["doc_id", *extra_keys]
    decisions = materialize(decisions.select(*join_keys, "kept"))
    dropped_or_duplicate_ids = materialize(
        decisions.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter(~F.col("kept") | (F.col("n_rows") > 1))
        .drop("n_rows")
    )
    row_struct = F.struct("*").alias("row")
    rows = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", row_struct)
    joined = lookup_join(rows, dropped_or_duplicate_ids, ["doc_id"], "left")
    unique_docs = joined.filter(F.col("kept").isNull()).select("row.*")
    duplicate_ids = dropped_or_duplicate_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs

    kept_keys = (
        lookup_join(decisions.filter("kept"), duplicate_ids, ["doc_id"])
        .select(join_keys)
        .distinct()
    )
    candidates = (
        joined.filter("kept")
        .select("row.*")
        .select(
            "doc_id",
            *(expr.alias(name) for name, expr in extra_keys.items()),
            row_struct
        )
        .groupBy(join_keys)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unique_docs.union(candidates.join(kept_keys, join_keys).select("row.*"))
