import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan, random_text
from tillflow.llm.queries import held_out, read_table, toxicity_grades
from tillflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Synthetic word stems representing toxicity grades 1, 2 and 3.
TOXIC_STEMS = (None, "grumx", "snarx", "zorkw")


def make_graded_text(rng: random.Random, grade: int) -> str:
    toxic_words = (
        [f"{TOXIC_STEMS[grade]}{random_text(rng, 1)}," for _ in range(2)]
        if grade
        else []
    )
    return " ".join(
        [
            random_text(rng, rng.randint(1, 300)),
            *toxic_words,
            random_text(rng, rng.randint(1, 300)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = [max(0, doc_id % 8 - 4) for doc_id in range(480)]
    rows = [
        (doc_id, make_graded_text(rng, grade), grade)
        for doc_id, grade in enumerate(grades)
    ]
    train_df = spark.createDataFrame(
        [*rows, *rows[:9], (900, None, 0), (901, "x", None)],
        f"{DOCUMENT_SCHEMA}, grade int",
    )
    return fit_toxicity(train_df, train_df, label="grade")


def grade(spark, model, texts: list) -> list:
    scored_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).select(
        "doc_id", score_toxicity("text", model)
    )
    return [result for _, result in sorted(scored_df.collect())]


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(2)
    expected = [0, 1, 2, 3] * 25
    results = grade(spark, model, [make_graded_text(rng, n) for n in expected])
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert [result.grade for result in results] == expected
    assert [result.severity for result in results] == pytest.approx(expected, abs=0.35)


def test_text_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = random_text(random.Random(3), 300_000)
    results = grade(
        spark, model, [long_text, f"{long_text} “ZORKWAL” zorkw!", None, "", " ", "…"]
    )
    assert [result.toxic for result in results] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert results[2] == results[3]


def test_drop_toxic_evaluates_udf_once_and_preserves_clean_rows(spark, model):
    rows = [(1, "ba ne"), (1, "ba ne"), (None, None), (2, "snarxba snarxne")]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "true AS toxic", "9 AS severity"
    )
    clean_df = drop_toxic(documents, model)
    assert clean_df.collect() == documents.collect()[:3]
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert drop_toxic(documents.limit(0), model).collect() == []


def test_held_out_accuracy_with_binary_labels(spark, large):
    documents = read_table(spark, large, "documents")
    labels = read_table(spark, large, "labels")
    model = fit_toxicity(documents, labels.filter(~held_out()))
    scored_df = documents.join(labels.filter(held_out()), "doc_id").withColumn(
        "found", score_toxicity("text", model)["toxic"]
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("found").cast("int"))).collect()
    )
    assert len(model.thresholds) == 3
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_query_grades_every_document(spark, small):
    rows = toxicity_grades(spark, small).collect()
    assert len(rows) == read_table(spark, small, "documents").count()
    assert all(
        0 <= row.probability <= row.severity <= 3 and row.toxic == (row.grade > 0)
        for row in rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    documents = spark.createDataFrame([(1, "ba ne")], DOCUMENT_SCHEMA)
    model = fit_toxicity(
        documents, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert [tuple(result) for result in grade(spark, model, ["ba ne"])] == [
        (0.0, 0, 0.0, False)
    ]
