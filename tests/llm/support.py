"""Synthetic text generators and brute-force reference implementations shared by the operator tests."""

import random
from collections import Counter
from collections.abc import Iterable

SYLLABLES = ("ba", "ne", "ti", "lo", "ru", "ska", "mé", "den", "vor", "qui", "al", "ço")
DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a synthetic text of ``num_words`` words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with up to ``num_replacements`` words replaced at random."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def reference_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    root = {node: node for node in ids}
    degree = Counter(node for edge in edges for node in edge)
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return {node: (degree[node], root[node]) for node in root}


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
