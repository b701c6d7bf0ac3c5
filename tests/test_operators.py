"""Tests for the generic operators against brute-force results, on both the default and hot-key paths."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tests.support import at, create_df, collect_sorted_rows
from tillflow.operators import baskets, joins, skew
from tillflow.operators.communities import detect_communities, with_degrees
from tillflow.operators.graphs import connected_components
from tillflow.operators.picking import sorted_page
from tillflow.operators.running import OrderedGroups, with_row_number


@pytest.mark.parametrize("hot", [None, "key = 5", "true"])
def test_running_aggregates(spark, hot):
    rng = random.Random(3)
    keys = [rng.choice([5, 5, rng.randint(1, 9)]) for _ in range(300)]
    rows = [
        (key, step, rng.choice([None, rng.randint(-9, 9)]))
        for step, key in enumerate(keys)
    ]
    groups = OrderedGroups("key", ["step"], hot and expr(hot))
    arranged_df = groups.arrange(create_df(spark, "key int, step int, value int", rows))
    result_df = groups.after(
        groups.before(arranged_df, total=(F.sum, "value"), top=(F.max, "value")),
        low=(F.min, "value"),
    )

    def expected_row(key, step):
        preceding = [
            value for k, s, value in rows if k == key and s < step and value is not None
        ]
        following = [
            value for k, s, value in rows if k == key and s > step and value is not None
        ]
        return (
            step,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert collect_sorted_rows(result_df, "step", "total", "top", "low") == [
        expected_row(key, step) for key, step, _ in rows
    ]


def test_with_row_number_numbers_rows_globally(spark):
    values = random.Random(4).sample(range(1000), 200)
    ranked_df = with_row_number(
        create_df(spark, "value int", [(value,) for value in values]), ["value"]
    )
    assert collect_sorted_rows(ranked_df, "place", "value") == list(
        enumerate(sorted(values), start=1)
    )


@pytest.mark.parametrize("hot_limit", [50, 1000])
def test_with_row_number_numbers_rows_per_group(spark, monkeypatch, hot_limit):
    monkeypatch.setattr(skew, "hot_limit", lambda rows, partitions: hot_limit)
    rows = [
        (key, value) for key, size in enumerate([120, 1, 7]) for value in range(size)
    ]
    ranked_df = with_row_number(
        create_df(spark, "key int, value int", rows[::-1]), ["value"], within="key"
    )
    assert collect_sorted_rows(ranked_df) == [
        (key, value, value + 1) for key, value in rows
    ]


def test_sorted_page_numbers_rows_from_offset(spark):
    assert collect_sorted_rows(
        sorted_page(spark.range(7), [desc("id")], offset=5, size=4)
    ) == [(6, 1), (7, 0)]
    with pytest.raises(ValueError):
        sorted_page(spark.range(7), ["id"], offset=-1, size=4)


@pytest.mark.parametrize("short_history", [10, 1000])
def test_lookup_as_of_uses_highest_seq_at_arrival_time(
    spark, monkeypatch, short_history
):
    monkeypatch.setattr(joins, "SHORT_HISTORY", short_history)
    rng = random.Random(5)

    def random_key():
        return rng.choice([None, 1, 1, rng.randint(2, 9)])

    changes = [
        (random_key(), seq, at(rng.randint(5, 30)), rng.choice([None, f"v{seq}"]))
        for seq in range(80)
    ]
    facts = [
        (fact_id, random_key(), rng.choice([None, *[at(rng.randint(0, 35))] * 9]))
        for fact_id in range(300)
    ]

    def expected_name(key, as_of):
        versions = [
            row
            for row in changes
            if key is not None and row[0] == key and as_of and row[2] <= as_of
        ]
        return versions[-1][3] if versions else None

    changes_with_duplicates_df = create_df(
        spark,
        "id int, seq int, arrived_at timestamp, name string",
        changes + changes[:9],
    )
    history = joins.DimensionHistory(
        changes_with_duplicates_df, "key", {"found": "name"}
    )
    result_df = joins.lookup_as_of(
        create_df(spark, "number int, key int, arrived_at timestamp", facts), history
    )
    assert collect_sorted_rows(result_df, "number", "found") == [
        (fact_id, expected_name(key, as_of)) for fact_id, key, as_of in facts
    ]


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        (2001, 2000),
        (3000, 3000),
    ]
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", [*edges, (4000, None)]))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def test_shared_hub_does_not_merge_communities(spark):
    hub = -1
    edges = [
        (fan, song)
        for fan in range(30)
        for song in [hub, *range(fan // 10 * 10, fan // 10 * 10 + 5)]
    ]
    communities_df = detect_communities(
        with_degrees(create_df(spark, "fan int, song int", edges), "fan", "song"),
        "fan",
        "song",
        2,
    )
    members = defaultdict(list)
    for fan, community in collect_sorted_rows(communities_df, "fan", "community"):
        members[community].append(fan)
    assert sorted(members.values()) == [
        list(range(start, start + 10)) for start in (0, 10, 20)
    ]


class TestBaskets:
    @pytest.fixture
    def contents(self):
        rng = random.Random(7)
        sizes = [60, 45, 45] + [rng.randint(1, 5) for _ in range(60)]
        return [rng.sample(range(80), size) for size in sizes] + [
            [500],
            [600, 601],
            [600, 601],
        ]

    @pytest.fixture
    def shared(self, contents):
        return Counter(
            pair for items in contents for pair in itertools.permutations(items, 2)
        )

    @pytest.fixture
    def subject(self, spark, contents, monkeypatch):
        monkeypatch.setattr(baskets, "BLOCK_ITEMS", 8)
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(contents)
            for item in [*items, items[0], None]
        ]
        return baskets.Baskets(
            create_df(spark, "cart long, thing long", rows), "cart", "thing"
        )

    def test_repeated_pairs(self, subject, contents, shared):
        item_counts = Counter(itertools.chain(*contents))
        expected = [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in shared.items()
            if a < b and count >= 2
        ]
        assert collect_sorted_rows(subject.repeated_pairs()) == sorted(expected)

    def test_neighbour_counts(self, subject, contents, shared):
        degrees = Counter(a for a, _ in shared)
        expected = {item: degrees[item] for item in itertools.chain(*contents)}
        assert dict(collect_sorted_rows(subject.neighbour_counts())) == expected

    @pytest.mark.parametrize("hot_limit", [20, 1000])
    def test_page_rank(self, subject, shared, monkeypatch, hot_limit):
        monkeypatch.setattr(skew, "hot_limit", lambda rows, partitions: hot_limit)
        out_weights = Counter(a for a, _ in shared.elements())
        scores = dict.fromkeys(out_weights, 1 / len(out_weights))
        for _ in range(5):
            contributions = {
                b: sum(scores[a] * shared[a, b] / out_weights[a] for a in scores)
                for b in scores
            }
            scores = {
                item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
            }
        assert dict(collect_sorted_rows(subject.page_rank(5, 0.85))) == pytest.approx(
            scores, rel=1e-12
        )
