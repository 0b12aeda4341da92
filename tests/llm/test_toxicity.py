"""Test the ordinal toxicity model on held-out data. The labeled texts and their "toxic" words are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from bucketmeter.llm import queries
from bucketmeter.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_cumulative_link,
    fit_severity_model,
    grade_documents,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
)

TOXIC_WORDS = [[], ["grumph", "snark"], ["blargh", "frell"], ["zounds", "gorram"]]


def make_labels_df(spark, records):
    return make_df(spark, records, "doc_id long, grade int")


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(9)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    feature_matrix = rng.random((20_000, 4)) < 0.3
    levels = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(feature_matrix), levels, features=4, penalty=0.2
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_four_grades_on_held_out_texts(spark):
    rng = random.Random(9)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=1200)
    texts = [
        " ".join([generate_text(30, n), *rng.sample(TOXIC_WORDS[grade], min(grade, 1))])
        for n, grade in enumerate(grades)
    ]
    docs_df = documents(spark, enumerate(texts))
    train_labels = list(enumerate(grades))[:900]
    model = fit_severity_model(
        docs_df,
        make_labels_df(
            spark, [*train_labels, train_labels[0], (None, 3), (1000, None), (-1, 3)]
        ),
        600,
    )
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    predictions = collect_rows(
        grade_documents(docs_df, model),
        "doc_id",
        "grade",
        "expected_severity",
        "is_toxic",
    )[900:]
    assert [row[1:] for row in predictions] == [
        (grade, pytest.approx(grade, abs=0.2), grade > 0) for grade in grades[900:]
    ]


def test_edge_case_rows_are_scored_on_full_text(odd_docs, no_docs):
    toxic_rows = [EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[-1]]
    model = SeverityModel(
        (0.0, 1.0),
        (2.0,),
        {max(text.split()[-9:], key=len): 5.0 for _, text in toxic_rows},
    )
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(collect_rows(filtered_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if row not in toxic_rows
    )
    predictions = collect_rows(grade_documents(odd_docs, model), "doc_id", "is_toxic")
    assert Counter(predictions) == Counter(
        (row[0], row in toxic_rows) for row in EDGE_CASE_ROWS
    )
    assert collect_rows(grade_documents(no_docs, model)) == []


@pytest.mark.parametrize("known", [[], [(4, 0), (5, 0)], [(1, 1), (5, 1)]])
def test_empty_or_single_class_labels_drop_no_rows(spark, odd_docs, known):
    assert drop_toxic(
        odd_docs, fit_severity_model(odd_docs, make_labels_df(spark, known))
    ).count() == len(EDGE_CASE_ROWS)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, larger_dir):
    docs_df, labels_df = (
        queries.read_table(spark, larger_dir, table)
        for table in ("documents", "labels")
    )
    model = fit_severity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0").withColumnRenamed("toxic", "grade")
    )
    held_out_df = grade_documents(docs_df, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(held_out_df, "toxic", "is_toxic"))
    assert len(model.thresholds) == 3
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0.85
    )
    assert (
        confusion_matrix[0, True]
        / (confusion_matrix[0, True] + confusion_matrix[0, False])
        < 0.01
    )
