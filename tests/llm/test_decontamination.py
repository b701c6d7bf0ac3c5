import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan, random_text
from tillflow.llm import decontamination
from tillflow.llm.decontamination import (
    MatchConfig,
    _QGramIndex,
    drop_contaminated,
    find_contamination,
)
from tillflow.llm.queries import benchmark_leaks, read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text`` by full dynamic programming."""
    chars = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(
            costs + 1,
            np.concatenate([[len(passage)], costs[:-1] + (chars != ord(char))]),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def brute_force_matches(text: str, items: list[str], config: MatchConfig) -> list[dict]:
    def normalise(text):
        return re.sub(r"[\W_]+", " ", text.lower()).strip()

    matches = []
    for item_id, item in enumerate(map(normalise, items)):
        length = min(len(item), config.passage_chars)
        starts = {*range(0, len(item) - length, config.stride), len(item) - length}
        distances = [
            substring_edit_distance(item[start : start + length], normalise(text))
            for start in starts
        ]
        match_distances = [
            distance
            for distance in distances
            if distance <= length * config.error_rate + 1e-9
        ]
        if match_distances and len(item) >= config.min_chars:
            matches.append(
                {
                    "item_id": item_id,
                    "edits": min(match_distances),
                    "passages": len(match_distances),
                }
            )
    return matches


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` corrupted with random insertions, deletions and substitutions."""
    edit_types = rng.choice([(0,), (1,), (0, 1, 2)])
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        edit_type = rng.choice(edit_types)
        text = (
            text[:position]
            + "z" * (edit_type != 1)
            + text[position + (edit_type != 0) :]
        )
    return text


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(passage_chars=40, stride=1, error_rate=0.2, q=3)],
)
@pytest.mark.parametrize("hits_at_once", [1 << 19, 600])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, matching, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [random_text(rng, 18), random_text(rng, 6), "", "too short", "la " * 30]
    texts = [
        "",
        "...",
        items[0][:50],
        items[0][50:],
        items[1][2:],
        items[1][:-2],
        "la " * 100,
    ]
    for _ in range(40):
        leak = apply_random_edits(rng, rng.choice(items[:2]), rng.randint(0, 16))
        texts.append(
            random_text(rng, rng.choice([0, 4]))
            + leak
            + random_text(rng, rng.choice([0, 4]))
        )
    index = _QGramIndex(
        pa.table({"item_id": range(len(items)), "text": items}), matching
    )
    expected = [brute_force_matches(text, items, matching) for text in texts]
    assert 5 < sum(map(bool, expected)) < len(texts) - 5
    assert index.search(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("shard_chars", [1_000_000, 300])
def test_detects_contamination_at_any_position_despite_formatting_and_edits(
    spark, shard_chars
):
    rng = random.Random(1)
    first, second, third = (random_text(rng, 40) for _ in range(3))
    benchmark = spark.createDataFrame(
        [(1, first), (2, second), (3, third), (3, third), (4, None), (5, "")],
        BENCHMARK_SCHEMA,
    )
    cases = {
        0: (random_text(rng, 200_000) + " " + first, [1]),
        1: (second.upper().replace(" ", ",\n  "), [2]),
        2: (
            f"{random_text(rng, 30)} {apply_random_edits(rng, third, 12)} {first[60:160]}",
            [1, 3],
        ),
        3: (f"{random_text(rng, 30)} {first[:50]} {random_text(rng, 30)}", []),
        4: (None, []),
        5: ("", []),
        None: ("😀 " * 50, []),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    documents = spark.createDataFrame(rows + rows[1:4], DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS matches", "2 AS contaminated"
    )
    actual = find_contamination(documents, benchmark, shard_chars=shard_chars).collect()
    assert len(actual) == len(cases)
    assert all(
        [match.item_id for match in row.matches] == cases[row.doc_id][1]
        for row in actual
    )
    assert all(row.contaminated == bool(row.matches) for row in actual)

    clean_df = drop_contaminated(documents, benchmark, shard_chars=shard_chars)
    assert clean_df.columns == documents.columns
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == [
        "3",
        "3",
        "4",
        "5",
        "None",
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(clean_df)
    assert (
        get_physical_plan(clean_df)
        .split("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    items = [row.text for row in read_table(spark, medium, "benchmark").collect()]
    documents = read_table(spark, medium, "documents").collect()
    expected = {
        row.doc_id: any(item in row.text for item in items) for row in documents
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated for row in benchmark_leaks(spark, medium).collect()
    } == expected


def test_empty_tables(spark):
    rows = [(1, random_text(random.Random(2), 30))]
    assert (
        find_contamination(
            spark.createDataFrame([], DOCUMENT_SCHEMA),
            spark.createDataFrame(rows, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_rejects_config_without_qgram_lemma_guarantee():
    with pytest.raises(ValueError, match="lemma"):
        MatchConfig(error_rate=0.2)
