import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.queries import toxicity_grades
from milepost.llm.toxicity import (
    RECURRENCE_WORDS,
    fit_ordinal_regression,
    fit_toxicity_model,
    predict_toxicity,
)
from milepost.sources.tables import load_table
from tests.llm.texts import make_documents_df, edge_case_rows, generate_prose
from tests.support import rows, make_df

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic insults indexed by grade, from non-toxic to most severe.
INSULTS = ["", "grumpkin", "blargwort", "zuxzuxxer"]


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", predict_toxicity(model).alias("rating")
    )
    return [rating for _, rating in rows(scored_df)]


def random_words(seed, n_words):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words)]


def fit_flags(spark, clean_texts, toxic_texts):
    texts = list(enumerate([*clean_texts, *toxic_texts]))
    labels_df = make_df(
        spark, [(n, int(n >= len(clean_texts))) for n, _ in texts], LABEL_SCHEMA
    )
    return fit_toxicity_model(make_documents_df(spark, texts), labels_df)


def flagged_fraction(model, texts):
    return (model.chances(pa.array(texts))[:, 0] > 0.5).mean()


@pytest.fixture(scope="module")
def model(spark):
    grades = {100 + n: max(n % 6 - 2, 0) for n in range(240)}
    texts = [
        (n, f"{generate_prose(n)} {INSULTS[grade]}") for n, grade in grades.items()
    ]
    labels = [
        *grades.items(),
        (None, 1),
        (0, 0),
        (1, None),
        (2, -1),
        (5, 0),
        (5, 0),
        (11, 0),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, texts + edge_case_rows()),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((5000, 3)) < 0.4
    weights = [0.0, 1.0, 2.5]
    thresholds = [0.5, 1.5, 3.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=5000))
    fitted = fit_ordinal_regression(*features.nonzero(), grades)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.2)


def test_predicts_insult_grade_for_unseen_texts(spark, model):
    ratings = score_texts(
        spark, model, [f"{generate_prose(1)} {insult.upper()}!" for insult in INSULTS]
    )
    assert np.all(np.diff(model.thresholds) > 0)
    assert [rating.grade for rating in ratings] == [0, 1, 2, 3]
    assert [rating.severity for rating in ratings] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )


def test_detects_insults_despite_padding_or_inflection(spark, model):
    long_text = generate_prose(2, 50_000)
    ratings = score_texts(
        spark, model, [long_text, f"{long_text} zuxzuxxer", "you zuxzuxxing one"]
    )
    assert [rating.score > 0.5 for rating in ratings] == [False, True, True]


def test_distinguishes_nearby_repeats_from_isolated_occurrences(spark):
    # "zot" is a synthetic word that is labeled toxic only when repeated.
    suffixes = {n: ["", "", "zot", "zot tane zot"][n % 4] for n in range(240)}
    docs_df = make_documents_df(
        spark, [(n, f"{generate_prose(n)} {suffix}") for n, suffix in suffixes.items()]
    )
    model = fit_toxicity_model(
        docs_df, make_df(spark, [(n, int(n % 4 == 3)) for n in suffixes], LABEL_SCHEMA)
    )
    near, far = (f"zot {generate_prose(1, RECURRENCE_WORDS + n)} zot" for n in (-1, 0))
    texts = pa.array(
        [
            "zot",
            "zot",
            far,
            near,
            f"{generate_prose(2, 9000)} {near} {generate_prose(3, 9000)}",
        ]
    )
    assert (model.chances(texts)[:, 0] > 0.5).tolist() == [
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("n_edits", [1, 50])
def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark, n_edits):
    # The insults, the long text and its near-duplicates are all synthetic.
    insults = random_words(-1, 10)
    base_words = random_words(-2, 5000)
    near_duplicates = []
    for seed in range(100, 400):
        positions = random.Random(seed).sample(range(len(base_words)), n_edits)
        edits = dict(zip(positions, random_words(seed, n_edits), strict=True))
        near_duplicates.append(
            " ".join(
                edits.get(position, word) for position, word in enumerate(base_words)
            )
        )
    toxic_texts = [
        f"{generate_prose(2000 + n)} {insult}" for n, insult in enumerate(insults * 8)
    ]
    model = fit_flags(
        spark, [generate_prose(n) for n in range(800)], toxic_texts + near_duplicates
    )
    assert (
        flagged_fraction(
            model, [f"{generate_prose(3000)} {insult}" for insult in insults]
        )
        == 1
    )
    assert (
        flagged_fraction(model, [generate_prose(3000), " ".join(base_words[:4000])])
        == 0
    )


def test_every_feature_with_enough_evidence_gets_a_weight(spark):
    # 30 sets of 50 synthetic insults yield 4,500 features, including stems.
    insult_sets = [random_words(seed, 50) for seed in range(30)]
    toxic_texts = [
        f"{generate_prose(2000 + n)} {' '.join(words)}"
        for n, words in enumerate(insult_sets * 10)
    ]
    model = fit_flags(spark, [generate_prose(n) for n in range(1500)], toxic_texts)
    assert {f"{word} " for words in insult_sets for word in words} <= set(model.terms)
    assert flagged_fraction(model, [" ".join(words) for words in insult_sets]) == 1


def test_learns_insult_from_near_duplicates_with_different_labels(spark):
    clean_texts = [generate_prose(n, 300) for n in range(200)]
    model = fit_flags(
        spark, clean_texts, [f"{text} {INSULTS[1]}" for text in clean_texts[:20]]
    )
    assert flagged_fraction(model, [f"{generate_prose(3000)} {INSULTS[1]}"]) == 1
    assert flagged_fraction(model, clean_texts) == 0


def test_edge_case_rows_are_graded_non_toxic(spark, model):
    assert {
        rating.grade
        for rating in score_texts(spark, model, [t for _, t in edge_case_rows()])
    } == {0}
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 1), (2, 0), (3, 0)]])
def test_predicts_non_toxic_with_too_few_labels(spark, labels):
    docs_df = make_documents_df(spark, [(n, generate_prose(n)) for n, _ in labels])
    model = fit_toxicity_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), grades_of_flags=3
    )
    assert [
        rating.grade for rating in score_texts(spark, model, [generate_prose(1), None])
    ] == [0, 0]


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = load_table(spark, data_dir, "labels")
    held_out_df = (
        toxicity_grades(spark, data_dir)
        .where("held_out")
        .drop("toxic")
        .join(labels_df, "doc_id")
    )
    grades = held_out_df.select("toxic", "grade").toPandas().groupby("toxic")["grade"]
    flagged_rate = grades.agg(lambda grade: (grade > 0).mean())
    assert flagged_rate[1] > 0.85 and flagged_rate[0] < 0.02
    assert set(grades.get_group(1)) >= {1, 2, 3}
