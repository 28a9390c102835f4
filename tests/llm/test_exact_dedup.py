import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from milepost.llm.exact_dedup import find_duplicate_groups
from milepost.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from milepost.llm.selection import filter_kept_documents
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, edge_case_rows
from tests.support import rows

ROWS = [
    *edge_case_rows(),
    *((-100 - n, text and text.upper()) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((2000 * n + 50, "Hot" if n % 2 else "hOT") for n in range(300)),
    (None, "hot"),
    (2**63 - 1, EDGE_CASE_TEXTS[-1] + "!"),
]


def reference_dedup(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        keep_id = max((id_ for id_ in ids if id_ is not None), default=None)
        digest = hashlib.sha256(content).hexdigest()
        yield from (
            (id_, keep_id, len(ids), id_ == keep_id and id_ is not None, digest)
            for id_ in ids
        )


@pytest.mark.parametrize("records", [[], ROWS], ids=["empty", "odd"])
def test_duplicate_groups_match_reference(spark, records):
    groups_df = find_duplicate_groups(make_documents_df(spark, records).repartition(5))
    assert Counter(rows(groups_df)) == Counter(reference_dedup(records))


def test_hash_collisions_do_not_merge_groups(spark):
    groups_df = find_duplicate_groups(
        make_documents_df(spark, ROWS), digest=lambda text: F.length(text) % 2
    )
    assert Counter(rows(groups_df.drop("digest"))) == Counter(
        row[:4] for row in reference_dedup(ROWS)
    )


def test_rows_with_same_id_and_different_text_are_grouped_separately(spark):
    records = [(1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "d")]
    groups_df = find_duplicate_groups(make_documents_df(spark, records))
    assert Counter(rows(groups_df)) == Counter(reference_dedup(records))


def test_keeps_one_row_per_group_with_shuffle_join(spark, as_if_large):
    docs = make_documents_df(spark, ROWS)
    deduped_df = filter_kept_documents(docs, find_duplicate_groups(docs))
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == sorted(
        {row[:1] for row in reference_dedup(ROWS) if row[3]}
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result_df = exact_duplicates(spark, str(data_dir))
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(EXACT_DUPLICATES_SQL)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan
