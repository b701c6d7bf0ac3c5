import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tillflow.llm.quality import (
    CHUNK_BYTES,
    QualityModel,
    _extract_chunks,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tillflow.llm.queries import (
    held_out,
    train_quality_model,
    quality_scores,
    read_table,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 200)) for _ in range(200)]
    # Corrupt every other text to create low-quality examples.
    rows = [
        (n, text if n % 2 else text.replace(" ", " ## "), n % 2)
        for n, text in enumerate(texts)
    ]
    train_df = spark.createDataFrame(
        [*rows, *rows[:5], (900, None, 1), (901, "x", None)],
        f"{DOCUMENT_SCHEMA}, quality int",
    )
    return fit_quality(train_df, train_df, steps=80)


def test_held_out_accuracy(spark, large):
    scored = (
        quality_scores(spark, large)
        .join(read_table(spark, large, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        scored.doc_id.is_unique
        and len(scored) == read_table(spark, large, "documents").count()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    pass_rate_by_label = scored[scored.held_out].groupby("quality").predicted.mean()
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.08


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillflow.llm.queries.fit_quality",
        lambda *tables: fit_quality(*tables, steps=5),
    )
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        train_quality_model(spark, small).filters
        == train_quality_model(spark, str(tmp_path)).filters
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layers = [
        layer + rng.normal(0, 0.1, layer.shape)
        for layer in vars(QualityModel.untrained(rng)).values()
    ]
    texts = pa.array([random_text(random.Random(n), 5 + 30 * n) for n in range(4)])
    labels = np.array([0, 1, 1, 0])

    def loss(layers: list[np.ndarray]) -> float:
        scores = QualityModel(*layers).score(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer_index, gradient in enumerate(
        QualityModel(*layers).gradients(*_extract_chunks(texts), labels)
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_layers = [
            layer + perturbation if n == layer_index else layer
            for n, layer in enumerate(layers)
        ]
        assert loss(perturbed_layers) - loss(layers) == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 360, 361, 5000]
)
def test_chunks_cover_every_sliding_window(length):
    text = "".join(
        random.Random(length).choices("abcdefghijklmnopqrstuvwxyz", k=length)
    )
    chunks = [
        chunk.tobytes().rstrip(b"\xff").decode()
        for chunk in _extract_chunks(pa.array([text]))[0]
    ]
    assert chunks and all(chunk in text for chunk in chunks)
    assert all(
        any(text[start : start + 16] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_scores_long_text_without_truncation(spark, model):
    clean_text = random_text(random.Random(2), 100_000)
    rows = [
        (1, clean_text),
        (2, clean_text[:20_000] + clean_text.replace(" ", " ## ")),
        (3, None),
        (4, ""),
    ]
    scores = dict(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .select("doc_id", score_quality("text", model))
        .collect()
    )
    assert scores[1] > 0.9 and scores[2] < 0.1 and 0 <= scores[3] == scores[4] <= 1


def test_drop_low_quality_leaves_remaining_rows_unchanged(spark, model):
    clean_text = random_text(random.Random(3), 50)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, clean_text.replace(" ", " ## ")),
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS quality"
    )
    assert drop_low_quality(documents, model).collect() == documents.collect()[:3]
    assert drop_low_quality(documents.limit(0), model).collect() == []


def test_empty_training_set_produces_neutral_score(spark):
    empty_df = spark.createDataFrame([], f"{DOCUMENT_SCHEMA}, quality int")
    assert (
        spark.range(1)
        .select(score_quality(lit("ba ne"), fit_quality(empty_df, empty_df)))
        .first()[0]
        == 0.5
    )
