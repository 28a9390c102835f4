from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm.quality import (
    FactorisationMachine,
    fit_factorisation_machine,
    fit_quality_model,
    quality_score,
)
from milepost.llm.queries import quality_scores
from milepost.llm.training import sample_labelled_documents, sigmoid
from milepost.sources.tables import load_table
from tests.llm.texts import make_documents_df, edge_case_rows, generate_prose
from tests.support import rows, make_df

LABEL_SCHEMA = "doc_id long, label int"


def make_feature_array(examples):
    return pa.array(
        [[{"index": i, "value": x} for i, x in row.items()] for row in examples]
    )


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    return FactorisationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(3, 6))
    )


def test_linear_time_score_matches_pairwise_sum(machine):
    examples = [{0: 1.0, 2: -0.5, 3: 2.0, 5: 0.25}, {}, {4: 3.0}]
    interaction_weights = machine.factors.T @ machine.factors
    expected = [
        machine.bias[0]
        + sum(machine.weights[i] * x[i] for i in x)
        + sum(interaction_weights[i, j] * x[i] * x[j] for i, j in combinations(x, 2))
        for x in examples
    ]
    assert machine.margins(make_feature_array(examples)) == pytest.approx(expected)


def test_gradients_match_finite_differences(machine):
    examples = make_feature_array([{0: 1.0, 2: -0.5, 3: 0.3}, {2: 1.0, 4: 0.5}])
    labels = np.array([1, 0])

    def loss():
        return -np.log(sigmoid(machine.margins(examples) * (2 * labels - 1))).mean()

    for parameters, gradient in zip(
        machine, machine.gradients(examples, labels), strict=True
    ):
        for index in np.ndindex(parameters.shape):
            base_loss = loss()
            parameters[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_feature_interactions_learn_xor():
    examples = make_feature_array(
        [{a: 1.0, 2 + b: 1.0} for a in (0, 1) for b in (0, 1)]
    )
    labels = np.array([0, 1, 1, 0])
    probabilities = sigmoid(
        fit_factorisation_machine(examples, labels, 4).margins(examples)
    )
    assert probabilities == pytest.approx(labels, abs=0.1)


def test_learns_from_metadata_features_alone(spark):
    docs = make_documents_df(spark, [(n, generate_prose(0)) for n in range(40)])
    docs = docs.withColumn("site", F.when(F.col("doc_id") % 2 == 1, "library"))
    model = fit_quality_model(
        docs, make_df(spark, [(n, n % 2) for n in range(30)], LABEL_SCHEMA), ["site"]
    )
    high_quality_df = docs.filter(quality_score(model) > 0.7)
    assert rows(high_quality_df, "doc_id") == [(n,) for n in range(1, 40, 2)]


def test_fits_and_scores_edge_case_rows(spark):
    docs = make_documents_df(spark, edge_case_rows())
    labels = [
        (None, 1),
        (3, None),
        (5, 1),
        (5, 0),
        (99, 1),
        *((n, n % 2) for n in range(6, 12)),
    ]
    model = fit_quality_model(
        docs, make_df(spark, [*labels, (0, 0)], LABEL_SCHEMA), ["rank"]
    )
    scored = docs.select("text", quality_score(model)).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(
        0 < score <= 1 if text and text.split() else score == 0
        for text, score in scored
    )
    assert len({score for text, score in scored if text == "Two words"}) == 1


def test_model_without_labels_accepts_any_non_blank_text(spark):
    empty_df = make_documents_df(spark, [])
    score = quality_score(
        fit_quality_model(empty_df, make_df(spark, [], LABEL_SCHEMA))
    ).alias("score")
    assert empty_df.select(score).isEmpty()
    assert rows(make_documents_df(spark, [(1, "word"), (2, "")]).select(score)) == [
        (0,),
        (1,),
    ]


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = make_documents_df(spark, [(n % 50, "text") for n in range(100)])
    labels = make_df(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA)
    sampled_ids = rows(sample_labelled_documents(docs, labels, 7), "doc_id")
    assert len(sampled_ids) == 7
    assert (
        rows(sample_labelled_documents(docs, labels.repartition(3), 7), "doc_id")
        == sampled_ids
    )


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = quality_scores(spark, data_dir).join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        predictions_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
