"""Repeat-purchase and device-churn propensity models for the week after a cutoff date.

Both are logistic regressions trained with the cutoff shifted back one week, so all training labels are known before
the actual cutoff. The week after the cutoff is held out and used only for evaluation.
"""

import datetime
import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from tillflow.models.learned import ModelResult
from tillflow.plans.buyers import aggregate_daily_buyer_orders
from tillflow.sources.scratch import materialize

HORIZON_DAYS = 7
ACTIVE_WITHIN_DAYS = 14


def repeat_purchase(orders: DataFrame, cut: datetime.date) -> ModelResult:
    """Predict the probability that each buyer with an order before ``cut`` orders in the week starting at ``cut``."""
    daily_orders = materialize(aggregate_daily_buyer_orders(orders), "buyer-days")

    def build_examples(cutoff: datetime.date) -> DataFrame:
        age = _days_before(cutoff)
        past_orders = F.sum(when(age > 0, col("orders")))
        features = _log_features(
            orders=past_orders,
            orders_last_week=F.sum(when(age.between(1, HORIZON_DAYS), col("orders"))),
            days_since_last=F.min(when(age > 0, age)),
            days_since_first=F.max(age),
        )
        return (
            daily_orders.groupBy("user_id")
            .agg(
                past_orders.alias("past_orders"),
                _active_in_horizon(age).alias("ordered"),
                features,
            )
            .filter(col("past_orders") > 0)
        )

    return _train_and_evaluate(
        build_examples, cut, "ordered", baseline=col("past_orders")
    )


def device_churn(launches: DataFrame, cut: datetime.date) -> ModelResult:
    """For devices active in the two weeks before ``cut``, predict the probability of no launch in the next week."""
    earliest = cut - datetime.timedelta(days=ACTIVE_WITHIN_DAYS + HORIZON_DAYS)
    device_days = materialize(
        launches.filter(col("dt") >= earliest).select("mid", "dt").distinct(),
        "device-days",
    )

    def build_examples(cutoff: datetime.date) -> DataFrame:
        age = _days_before(cutoff)
        recent_age = when(age.between(1, ACTIVE_WITHIN_DAYS), age)
        features = _log_features(
            active_days=F.count(recent_age),
            active_days_last_week=count_if(recent_age <= HORIZON_DAYS),
            days_since_last=F.min(recent_age),
            days_since_first=F.max(recent_age),
        )
        return (
            device_days.groupBy("mid")
            .agg(
                F.count(recent_age).cast("int").alias("active_days"),
                (~_active_in_horizon(age)).alias("churned"),
                features,
            )
            .filter(col("active_days") > 0)
        )

    return _train_and_evaluate(
        build_examples, cut, "churned", baseline=-col("active_days")
    )


def _train_and_evaluate(
    build_examples: Callable[[datetime.date], DataFrame],
    cut: datetime.date,
    label: str,
    baseline: Column,
) -> ModelResult:
    """Train and score a model. The summary holds its weights and the held-out ROC AUC of it and of ``baseline``."""
    training = build_examples(cut - datetime.timedelta(days=HORIZON_DAYS)).withColumn(
        "label", col(label).cast("double")
    )
    intercept, weights = _fit(training)
    log_odds = sum(
        (col("features")[name] * weight for name, weight in weights.items()),
        lit(intercept),
    )
    probability = F.round(1 / (1 + exp(-log_odds)), 6)
    scored = materialize(
        build_examples(cut).withColumn("score", probability).drop("features"), "scores"
    )
    held_out = scored.select(
        col(label).cast("double").alias("label"),
        "score",
        (baseline * 1.0).alias("baseline"),
    )
    row_count, positive_count = _count_labels(held_out)

    def compute_auc(column: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column)
        auc = evaluator.evaluate(held_out) if 0 < positive_count < row_count else None
        return lit(auc).cast("double").alias(f"{column}_auc")

    summary = scored.sparkSession.range(1).select(
        lit(row_count).alias("rows"),
        lit(positive_count).alias(label),
        *map(compute_auc, ("score", "baseline")),
        lit(intercept).alias("intercept"),
        *[lit(weight).alias(f"weight_of_{name}") for name, weight in weights.items()],
    )
    return ModelResult(scored, summary)


def _fit(training: DataFrame) -> tuple[float, dict[str, float]]:
    """Return the fitted intercept and feature weights. Fall back to a smoothed base rate if a class is missing."""
    # Features are small counts, so most examples are duplicates. Weighted distinct rows keep optimizer passes cheap.
    weighted = materialize(
        training.groupBy("features", "label").agg(F.count("*").alias("weight")),
        "examples",
    )
    row_count, positive_count = _count_labels(weighted, col("weight"))
    feature_names = training.schema["features"].dataType.names
    if not 0 < positive_count < row_count:
        return math.log(
            (positive_count + 1) / (row_count - positive_count + 1)
        ), dict.fromkeys(feature_names, 0.0)
    vectors = weighted.withColumn("features", array_to_vector(array("features.*")))
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5).fit(vectors)
    return model.intercept, dict(
        zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
    )


def _count_labels(examples: DataFrame, weight: Column | int = 1) -> tuple[int, int]:
    row_count, positive_count = examples.agg(
        F.sum(lit(weight)), F.sum(when(col("label") == 1, weight))
    ).first()
    return row_count or 0, positive_count or 0


def _days_before(cutoff: datetime.date) -> Column:
    return datediff(lit(cutoff), "dt")


def _active_in_horizon(age: Column) -> Column:
    return F.max(age.between(1 - HORIZON_DAYS, 0))


def _log_features(**counts: Column) -> Column:
    log_cols = [
        log1p(greatest(count, lit(0))).alias(name) for name, count in counts.items()
    ]
    return struct(*log_cols).alias("features")
