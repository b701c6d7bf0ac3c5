"""Evaluate models against held-out data and simple baselines."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    DAY,
    TODAY,
    app_log,
    create_df,
    make_order_line,
    money,
    order,
    collect_sorted_rows,
    collect_sql_rows,
)
from tillflow.models import forecast, propensity, recommendations
from tillflow.operators.communities import detect_communities, with_degrees
from tillflow.plans import activity, facts
from tillflow.queries import predictions
from tillflow.shop import Shop

CUTOFF_DATE = datetime.date(2024, 1, 24)


def roc_auc(scores, labels) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_segment_inertia_does_not_exceed_spend_quintile_baseline(
    spark, medium, tmp_path
):
    buyers = (
        predictions.buyer_segments(spark, medium, tmp_path)
        .toPandas()
        .sort_values(["spend", "user_id"])
    )
    features = buyers[["recency", "frequency", "spend"]]
    centroids = features.groupby(buyers.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(features.to_numpy(), 5)
    )

    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    assert (
        set(buyers.segment) == set(range(5))
        and (distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    )
    assert distances[range(len(buyers)), buyers.segment].sum() <= baseline_inertia
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "segment_centres")),
        "segment",
        *features.columns,
    )
    assert np.allclose([row[1:] for row in saved_centroids], centroids)


def test_recommendations_outperform_popularity_baseline(spark, medium, tmp_path):
    train_skus = defaultdict(set)
    held_out_skus = defaultdict(set)
    recommended = defaultdict(list)
    for user, sku, day in collect_sql_rows(
        medium,
        "SELECT user_id, sku_id, dt FROM shares WHERE user_id + sku_id IS NOT NULL",
    ):
        (train_skus if day < CUTOFF_DATE else held_out_skus)[user].add(sku)
    for user, *entry in collect_sorted_rows(
        predictions.sku_recommendations(spark, medium, tmp_path)
    ):
        recommended[user].append(entry)
    buyer_counts = Counter(itertools.chain(*train_skus.values()))
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    assert recommended.keys() == train_skus.keys()
    hits = baseline_hits = 0
    for user, entries in recommended.items():
        ranks, skus, scores = zip(*entries, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(skus) & (buyer_counts.keys() - train_skus[user])) == 10
        hits += not held_out_skus[user].isdisjoint(skus)
        baseline_hits += not held_out_skus[user].isdisjoint(
            [sku for sku in popular_skus if sku not in train_skus[user]][:10]
        )
    assert hits > baseline_hits
    assert (
        spark.read.parquet(str(tmp_path / "recommendation_quality")).first().hits
        == hits
    )


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(8)
    skus_by_user = {
        user: set(rng.sample(range(user % 4 * 9, user % 4 * 9 + 14), rng.randint(1, 8)))
        for user in range(60)
    }
    edges_df = create_df(
        spark,
        "user_id long, sku_id long",
        [(user, sku) for user, skus in skus_by_user.items() for sku in skus],
    )
    communities_df = detect_communities(
        with_degrees(edges_df, "user_id", "sku_id"),
        "user_id",
        "sku_id",
        recommendations.ITERATIONS,
    )
    community = dict(collect_sorted_rows(communities_df, "user_id", "community"))
    buyer_counts = Counter(itertools.chain(*skus_by_user.values()))
    expected = []
    for user, skus in skus_by_user.items():
        peer_counts = Counter(
            itertools.chain(
                *[
                    skus_by_user[peer]
                    for peer in skus_by_user
                    if community[peer] == community[user]
                ]
            )
        )
        candidates = sorted(
            buyer_counts.keys() - skus,
            key=lambda sku: (-peer_counts[sku], -buyer_counts[sku], sku),
        )
        expected += [
            (user, rank, sku) for rank, sku in enumerate(candidates[:10], start=1)
        ]

    purchases = edges_df.union(edges_df).union(
        create_df(spark, edges_df.schema, [(None, 1), (1, None)])
    )
    recommended = recommendations.recommend(
        purchases.withColumn("dt", lit(TODAY)), CUTOFF_DATE
    ).predictions
    assert collect_sorted_rows(recommended, "user_id", "place", "sku_id") == expected


def test_recommends_remaining_skus_when_few_are_unpurchased(spark, inbox, monkeypatch):
    monkeypatch.setattr(recommendations, "STRAND_LENGTH", 7)
    inbox.deliver("order_info", order(1, user_id=1), order(2, user_id=2))
    inbox.deliver(
        "order_detail",
        *[make_order_line(sku, 1 if sku < 40 else 2, sku_id=sku) for sku in range(43)],
    )
    recommended = collect_sorted_rows(
        predictions.sku_recommendations(spark, inbox.path), "user_id", "sku_id"
    )
    assert recommended == [(1, 40), (1, 41), (1, 42), *[(2, sku) for sku in range(10)]]


MODEL_CASES = {
    "repeat_purchase": (
        propensity.repeat_purchase,
        lambda shop: shop.orders,
        ["user_id", "score"],
    ),
    "churn": (propensity.device_churn, lambda shop: shop.launches, ["mid", "score"]),
    "recommendations": (
        recommendations.recommend,
        lambda shop: facts.join_order_lines(shop.orders, shop.lines),
        [],
    ),
    "forecast": (
        forecast.forecast_week,
        lambda shop: activity.devices_by_hour(shop.launches),
        ["dt", "hr", "forecast"],
    ),
}


@pytest.mark.parametrize("name", MODEL_CASES)
def test_post_cutoff_data_does_not_leak_into_predictions(side_by_side, small, name):
    def assert_no_leakage(spark, name):
        fit_model, load_history, columns = MODEL_CASES[name]
        history = load_history(Shop.at(spark, small))
        full_predictions, pre_cutoff_predictions = (
            fit_model(df, CUTOFF_DATE).predictions
            for df in (history, history.where(col("dt") < CUTOFF_DATE))
        )
        assert collect_sorted_rows(full_predictions, *columns) == collect_sorted_rows(
            pre_cutoff_predictions, *columns
        )

    side_by_side(assert_no_leakage)


def test_discount_abuse_on_first_orders_ranks_highest(spark, inbox):
    def make_discounted_order(order_id, user_id, discount):
        amounts = {"benefit_reduce_amount": money(discount), "feight_fee": money(0)}
        return order(
            order_id,
            placed=order_id * DAY,
            paid=40 - discount,
            original=40,
            user_id=user_id,
            **amounts,
        )

    abuser_ids = [900, 901, 902, 903]
    inbox.deliver(
        "order_info", *[make_discounted_order(n, n % 50, n % 3 * 4) for n in range(300)]
    )
    inbox.deliver("order_info", *[make_discounted_order(n, n, 38) for n in abuser_ids])
    inbox.deliver(
        "order_detail", *[make_order_line(n, n) for n in [*range(300), *abuser_ids]]
    )
    inbox.deliver("app_log", *[app_log(f"own_{n}", 0, uid=str(n)) for n in range(50)])
    inbox.deliver("app_log", *[app_log("farm", 0, uid=str(n)) for n in abuser_ids])
    ranking = collect_sorted_rows(
        predictions.order_anomaly_scores(spark, inbox.path), "place", "order_id"
    )
    assert [rank for rank, _ in ranking] == list(range(1, 305))
    assert [order_id for _, order_id in ranking[:4]] == abuser_ids
