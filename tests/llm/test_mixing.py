import random
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.support import get_physical_plan
from tillflow.llm.mixing import SOURCE_TARGETS_SQL, mix_corpus, plan_mix, word_count
from tillflow.llm.queries import read_table, source_mix
from tillflow.operators import skew

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def assert_meets_targets(plan: pd.DataFrame, documents: pd.DataFrame) -> None:
    expected = (
        duckdb.connect().register("documents", documents).sql(SOURCE_TARGETS_SQL).df()
    )
    plan, expected = (
        df.sort_values("doc_id", ignore_index=True) for df in (plan, expected)
    )
    pd.testing.assert_frame_equal(plan[expected.columns], expected, check_dtype=False)
    assert (
        plan.copies.between(0, 3).all()
        and (plan.taken == plan.copies * plan["size"]).all()
    )
    for _, source_plan in plan.groupby("source", dropna=False):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max() / 2 + 1e-6
        )


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    counts = {
        "a": 3,
        "B": 400,
        "b": 30,
        "é": 2,
        "😀": 60,
        "\uffee": 40,
        "": 5,
        None: 20,
    }
    rows = [
        ("w " * rng.randint(1, 40), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [
        (None, "a"),
        ("", "blank"),
        ("\t\x0b", None),
        ("one\xa0word", "b"),
        ("w " * 3000, "B"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    # Random byte strings, deliberately including invalid UTF-8.
    rng = random.Random(2)
    fragments = [
        bytes([byte]) for byte in b"a \t\n\x0b\x0c\r\x00\x08\x0e\x1f\xe2\xff"
    ] + ["\xa0\u3000😀".encode()]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(500)
    ] + [None, b"w " * 700_000]
    raw_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, raw binary")
    counts_df = raw_df.select("doc_id", word_count(col("raw").cast("string")))
    assert dict(counts_df.collect()) == {
        doc_id: len((text or b"").split()) for doc_id, text in enumerate(texts)
    }


def test_query_meets_source_targets(spark, medium):
    assert_meets_targets(
        source_mix(spark, medium).toPandas(),
        read_table(spark, medium, "documents").toPandas(),
    )


def test_redistributes_excess_from_capped_sources_and_ignores_partitioning(
    spark, monkeypatch
):
    documents = spark.createDataFrame(make_skewed_corpus(), SOURCE_DOCUMENT_SCHEMA)
    plan = plan_mix(documents, (5, 2, 1)).toPandas()
    assert_meets_targets(plan, documents.toPandas())
    assert (
        plan[
            (plan.target == 3 * plan.source_size) & (plan.source_size > 0)
        ].source.nunique()
        > 1
    )

    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    repartitioned_plan = plan_mix(documents.repartition(7), (5, 2, 1)).toPandas()
    assert dict(zip(repartitioned_plan.doc_id, repartitioned_plan.taken)) == dict(
        zip(plan.doc_id, plan.taken)
    )


def test_weighted_sampling_matches_inclusion_probabilities(spark):
    documents = spark.range(12_000).selectExpr(
        "id AS doc_id", "'w w' AS text", "'s' AS source", "id % 4 AS score"
    )
    plan = plan_mix(documents, [1], share=1.3, priority=col("score")).toPandas()
    by_score = plan.groupby(plan.doc_id % 4)[["copies", "inclusion"]].mean()
    assert list(by_score.inclusion) == pytest.approx([0, 0.2, 0.4, 0.6])
    assert list(by_score.copies - 1) == pytest.approx([0, 0.2, 0.4, 0.6], abs=0.025)
    assert plan.copies.sum() == 15_600


def test_mix_upsamples_whole_rows_using_weights_table(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (2, "c d", None),
        (3, "e f", "unlisted"),
        (None, "g", "x"),
        (4, None, "x"),
    ]
    documents = spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA).selectExpr(
        "*", "7 size", "8 copy", "9 key", "0 target"
    )
    mixed_df = mix_corpus(
        documents,
        spark.createDataFrame([("x", 2), (None, 1)], "source string, weight int"),
    )
    assert sorted((row.doc_id, row.copy, row.size) for row in mixed_df.collect()) == [
        (1, 1, 7),
        (1, 2, 7),
        (2, 1, 7),
    ]


@pytest.mark.parametrize("priority", [None, "nullif(doc_id % 5, 4) - 1"])
def test_mix_matches_plan_without_shuffling_text(spark, priority):
    documents = spark.createDataFrame(
        make_skewed_corpus(), SOURCE_DOCUMENT_SCHEMA
    ).selectExpr("*", "1 `row`", "2 `last`", "3 `a.b`")
    options = {"share": 0.7, "seed": 3, "priority": priority and expr(priority)}
    mixed_df = mix_corpus(documents, (5, 2, 1), **options)
    assert mixed_df.columns == [
        *documents.columns,
        "copy",
    ] and "hashpartitioning" not in get_physical_plan(mixed_df)
    plan_df = (
        plan_mix(documents, (5, 2, 1), **options)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == dict(plan_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert [
        row.taken
        for row in plan_mix(
            spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA), (5, 2, 1)
        ).collect()
    ] == [0] * len(rows)
