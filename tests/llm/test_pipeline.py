import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from milepost.sources.scratch import materialize
from tests.llm.texts import make_documents_df, edge_case_rows, generate_prose
from tests.support import rows, make_df

# Synthetic corpus: clean, low-quality and toxic (invented insult) docs, plus clean-doc duplicates.
CLEAN_DOCS = {n: generate_prose(n, 2000 if n < 3 else 80) for n in range(90)}
LOW_QUALITY_DOCS = {
    n: generate_prose(n).upper().replace(" ", "!! ") for n in range(100, 130)
}
TOXIC_DOCS = {
    n: f"{generate_prose(n)} blargwort {generate_prose(n + 500, 20)}"
    for n in range(200, 230)
}
EXACT_DUPLICATES = {300: CLEAN_DOCS[10], 301: CLEAN_DOCS[11].capitalize()}
NEAR_DUPLICATES = {400: CLEAN_DOCS[0] + " tane", 401: CLEAN_DOCS[12].replace(" ", "  ")}


def make_corpus_df(spark, records):
    return (
        make_documents_df(spark, records)
        .withColumn("n_chars", F.length("text"))
        .coalesce(2)
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | TOXIC_DOCS
        | EXACT_DUPLICATES
        | NEAR_DUPLICATES
        | {500: None, 501: ""}
    )
    make_corpus_df(spark, texts.items()).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS
    ]
    labels = make_df(
        spark, [*labels, (500, None, None)], "doc_id long, quality int, toxic int"
    )
    labels.coalesce(1).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_packs_only_clean_deduplicated_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert {row.doc_id for row in packed_df.collect()} == CLEAN_DOCS.keys() - {
        10,
        11,
    } | EXACT_DUPLICATES.keys()
    assert packed_df.filter(F.col("offset") + F.col("length") > 1024).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    docs = materialize(make_corpus_df(spark, edge_case_rows()))
    result_df = stage(spark, docs, corpus)
    ids = [doc_id for (doc_id,) in rows(result_df, "doc_id")]
    if name == "packing":
        assert set(ids) == {doc_id for doc_id, _ in edge_case_rows()}
    elif name == "quality":
        assert not {0, 1, 2, 3} & set(ids)
    else:
        expected = {
            "toxicity": [None, *range(6), *range(5, 12)],
            "exact_dedup": list(range(1, 12)),
            "near_dedup": [0, *range(4, 12)],
        }
        assert ids == expected[name]
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert stage(spark, materialize(docs.limit(0)), corpus).collect() == []


def test_exact_dedup_compares_text_when_ids_are_duplicated(spark):
    records = [(1, "copied"), (1, "own"), (1, "OWN"), (1, None), (2, "Copied")]
    input_dfs = (
        make_corpus_df(spark, ordering) for ordering in (records, records[::-1])
    )
    deduped_dfs = (
        corpus_pipeline.drop_exact_copies(spark, docs, "") for docs in input_dfs
    )
    results = [rows(docs, "doc_id", "text") for docs in deduped_dfs]
    assert results[0] == results[1]
    lowercased = [(doc_id, text and text.lower()) for doc_id, text in results[0]]
    assert lowercased == [(1, None), (1, "own"), (2, "copied")]


def test_near_dedup_compares_text_when_ids_are_duplicated(spark):
    expected = [(1, CLEAN_DOCS[5]), (2, CLEAN_DOCS[6]), (2, CLEAN_DOCS[7])]
    docs = make_corpus_df(
        spark, [*expected, (2, CLEAN_DOCS[5]), (2, CLEAN_DOCS[7]), (3, CLEAN_DOCS[6])]
    )
    deduped_df = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert rows(deduped_df, "doc_id", "text") == sorted(expected)
