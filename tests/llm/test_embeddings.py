import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import reference_components
from tillflow.llm.embeddings import (
    _cosine_error_bound,
    _quantise,
    find_embedding_groups,
)
from tillflow.llm.queries import embedding_dedup, read_table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(vectors: dict, threshold: float = 0.95) -> dict:
    valid_vectors = {
        i: v
        for i, v in vectors.items()
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    }
    edges = []
    for dim in set(map(len, valid_vectors.values())):
        ids = [i for i, vector in valid_vectors.items() if len(vector) == dim]
        unit = np.array(
            [np.array(valid_vectors[i]) / math.hypot(*valid_vectors[i]) for i in ids]
        )
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(unit @ unit.T >= threshold, 1))
        ]
    return {
        i: (n_links, root, i == root)
        for i, (n_links, root) in reference_components(vectors, edges).items()
    }


def as_dict(result_df) -> dict:
    rows = result_df.collect()
    assert len(rows) == len({row.vec_id for row in rows})
    return {row.vec_id: (row.n_links, row.component_id, row.kept) for row in rows}


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_edge_case_vectors() -> dict:
    rng = np.random.default_rng(1)
    centre = rng.normal(size=24)
    anchors = rng.normal(size=(60, 24))
    vectors = [
        *anchors,
        *[
            make_vector_at_cosine(rng, anchor, 0.95 + (-1) ** n * 10.0 ** -(2 + n % 9))
            for n, anchor in enumerate(anchors)
        ],
        *[make_vector_at_cosine(rng, centre, 0.974) for _ in range(300)],
        *[centre] * 20,
        *[centre * 1e300, centre * 1e-300, -centre, centre[:8], centre[:8] * 3],
        *[np.ones(1100), np.ones(1100) + rng.normal(size=1100) * 0.32],
    ]
    degenerate = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [2.0],
    ]
    return dict(
        enumerate([vector.tolist() for vector in vectors] + degenerate, start=-50)
    )


@pytest.mark.parametrize("block_bytes", [16 << 20, 4000])
def test_matches_brute_force_near_similarity_threshold(side_by_side, block_bytes):
    def check(spark, block_bytes):
        vectors = make_edge_case_vectors()
        rows = [*vectors.items(), *list(vectors.items())[:5], (None, [1.0])]
        df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
            "*", "1 AS id", "2 AS vector", "3 AS kept"
        )
        assert as_dict(
            find_embedding_groups(df, block_bytes=block_bytes)
        ) == brute_force_groups(vectors)

    side_by_side(check)


def test_query_matches_brute_force(spark, medium):
    vectors = dict(
        read_table(spark, medium, "embeddings").select("vec_id", "embedding").collect()
    )
    assert as_dict(embedding_dedup(spark, medium)) == brute_force_groups(vectors)


def test_quantisation_error_bound_is_valid_and_tight():
    vectors = np.random.default_rng(2).standard_t(2, (400, 64))
    quantised = _quantise(pa.array(vectors.tolist()))
    dequantised = (
        np.array(quantised.field("codes").to_pylist())
        * quantised.field("scale").to_numpy()[:, None]
    )
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    error = quantised.field("error").to_numpy()
    error_bound = _cosine_error_bound(error[:, None], error)
    assert (np.abs(dequantised @ dequantised.T - unit @ unit.T) <= error_bound).all()
    assert error_bound.max() < 0.05


def test_empty_table(spark):
    assert (
        find_embedding_groups(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect()
        == []
    )
