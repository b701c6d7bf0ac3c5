import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    reference_components,
    random_text,
    replace_random_words,
)
from tillflow.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tillflow.llm.links import find_component_roots
from tillflow.llm.packed import BUCKET_SCHEMA, PackedReduction
from tillflow.llm.queries import jaccard_join, read_table

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> dict:
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        return (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in itertools.combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), *group)
        for doc_id, group in reference_components(shingles, edges).items()
    }


def as_dict(result_df) -> dict:
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_shingles, row.n_links, row.component_id) for row in rows}


def make_edge_case_corpus() -> dict:
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    edit_chain = list(
        itertools.accumulate(
            range(30),
            lambda text, _: replace_random_words(rng, text, 2),
            initial=random_text(rng, 100),
        )
    )
    texts = [
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one\x0btwo",
            "one two ",
            "one\xa0two",
            "É",
            "é",
            "a\x00",
            "a",
        ],
        *[
            "a b c d e f g h",
            "a b c d e f g",
            "a b c d e f",
            "x " * 500,
            "x x x x x",
            "x x x x",
        ],
        *["w" * 40 + "a", "w" * 40 + "b", "abcdefgh12345678", "12345678abcdefgh"],
        *[
            long_text,
            replace_random_words(rng, long_text, 500),
            long_text[: len(long_text) // 2] + " " + random_text(rng, 15_000),
        ],
        *edit_chain,
        *[base_text] * 40,
        *[replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(150)],
        *[f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(100)],
        *[" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(80)],
        *[random_text(rng, rng.randint(1, 200)) for _ in range(100)],
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "percent", "block_entries"),
    [(5, 75, 1 << 20), (5, 75, 4000), (2, 40, 20_000), (1, 100, 9000)],
)
def test_matches_brute_force_across_block_sizes(
    side_by_side, words, percent, block_entries
):
    def check(spark, words, percent, block_entries):
        texts = make_edge_case_corpus()
        documents = spark.createDataFrame(
            list(texts.items()), DOCUMENT_SCHEMA
        ).repartition(3)
        assert as_dict(
            find_jaccard_groups(documents, words, percent, block_entries)
        ) == brute_force_groups(texts, words, percent)

    side_by_side(check)


def test_multilevel_packed_reduction_matches_group_by_sum(spark):
    reduction = PackedReduction(np.add.reduceat, bits=7, bits_per_level=3)
    pairs = spark.range(0, 30_000, 1, 5).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 4000)) AS key", "id AS value"
    )

    def split_into_buckets(batches):
        for batch in batches:
            yield from reduction.deal(*map(np.asarray, batch.columns)).to_batches()

    result_df = reduction.finish(
        pairs.mapInArrow(split_into_buckets, BUCKET_SCHEMA),
        lambda *cols: pa.table(cols, ["k", "v"]),
        "k long, v long",
    )
    assert sorted(result_df.collect()) == sorted(
        pairs.groupBy("key").sum("value").collect()
    )


def test_query_matches_brute_force(spark, medium):
    texts = dict(
        read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    assert as_dict(jaccard_join(spark, medium)) == brute_force_groups(texts)


def test_counts_all_links_when_group_exceeds_chunk_size(spark):
    base_text = random_text(random.Random(2), 40)
    documents = spark.range(2300).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    assert set(as_dict(find_jaccard_groups(documents)).values()) == {(37, 2299, 0)}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(3), 50)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (9, text + " more"),
        (4, None),
        (5, None),
        (6, "other"),
        (None, "no id"),
    ]
    colliding_cols = {
        name: f"'{name}'"
        for name in ("id", "size", "copies", "component_id", "row", "`a.b`")
    }
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        *[f"{v} AS {n}" for n, v in colliding_cols.items()], "*"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted((row.doc_id, row.size) for row in deduplicated_df.collect()) == [
        (doc_id, "size") for doc_id in range(3, 7)
    ]


def test_empty_table(spark):
    assert (
        find_jaccard_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 60)
    edges = [
        *itertools.pairwise(path),
        *[(500, leaf) for leaf in range(480, 540)],
        (900, 900),
    ]
    actual = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=25
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, (_, root) in expected.items() if node != root
    )
