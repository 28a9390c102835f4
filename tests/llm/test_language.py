from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm.language import viterbi_decode, fit_language_model, identify_language
from milepost.llm.queries import languages
from milepost.sources.tables import load_table
from tests.llm.texts import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import rows, make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ne mo ri su",
    "bb": "schl öff ung brü echt",
    "cc": "до ми ра ство ни",
}


def predict_languages(spark, model, texts):
    docs = make_documents_df(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in rows(
            docs.select("doc_id", identify_language(model).alias("x"))
        )
    ]


def make_labelled_df(spark, records):
    return with_clashing_columns(
        make_df(spark, records, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_prose(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    edge_cases = [
        (None, "ta ne", "aa"),
        (200, None, "aa"),
        (201, "ecksx", None),
        (202, "1 2", "dd"),
    ]
    return fit_language_model(
        make_labelled_df(spark, records + edge_cases), rows_per_language=20
    )


def test_viterbi_matches_brute_force():
    offsets = np.array([0, 3, 3, 9, 10, 15])
    scores = np.random.default_rng(0).normal(size=(15, 3))
    scores[4, :2] = -np.inf
    labels = viterbi_decode(scores, offsets, 0.8)
    for start, end in zip(offsets, offsets[1:], strict=False):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    sizes = [("aa", 20), ("bb", 40), ("cc", 1), ("aa", 15)]
    parts = [generate_prose(999, n, SYLLABLES[lang]) + " 🙂 " for lang, n in sizes]
    ends = np.cumsum(list(map(len, parts))).tolist()
    (prediction,) = predict_languages(spark, model, ["".join(parts)])
    assert prediction.lang == "bb" and 0.5 < prediction.score < 1
    assert prediction.spans == list(
        zip([0, *ends], ends, "aa bb cc aa".split(), strict=False)
    )


def test_single_foreign_word_or_unknown_script_does_not_switch_language(spark, model):
    text = "1. tane mori schlöffung suta 日本語 rine"
    assert predict_languages(spark, model, [text]) == [
        ("aa", 1.0, [(0, len(text), "aa")])
    ]


def test_handles_edge_case_rows(spark, model):
    texts = [text for _, text in edge_case_rows()] + ["́ 🙂️"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
            assert (prediction.spans[0].start, prediction.spans[-1].end) == (
                0,
                len(text),
            )
        else:
            assert prediction == ("und", 0.0, [])


def test_handles_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, model, [None]) == [("und", 0.0, [])]
    assert (
        predict_languages(
            spark, fit_language_model(make_labelled_df(spark, [])), ["word"]
        )[0].lang
        == "und"
    )


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = languages(spark, data_dir).join(
        load_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert predictions_df.filter("held_out").agg(accuracy).first()[0] > 0.98
