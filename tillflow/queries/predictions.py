"""Model training and scoring jobs. Each writes a model summary, such as holdout metrics, under ``output``."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import parse_day
from tillflow.models import anomalies, forecast, propensity, recommendations, segments
from tillflow.plans import activity, buyers, facts
from tillflow.queries.defaults import AS_OF, MODEL_CUTOFF, resolve_output_path
from tillflow.shop import Location, Shop


def repeat_purchase_model(
    spark: SparkSession,
    inputs: Location,
    output: str | None = None,
    cut: str = MODEL_CUTOFF,
) -> DataFrame:
    """Predict each buyer's probability of ordering again within a week of the cutoff date."""
    result = propensity.repeat_purchase(Shop.at(spark, inputs).orders, parse_day(cut))
    return result.report(
        f"{resolve_output_path(spark, output)}/repeat_purchase_quality"
    )


def device_churn_model(
    spark: SparkSession,
    inputs: Location,
    output: str | None = None,
    cut: str = MODEL_CUTOFF,
) -> DataFrame:
    """Predict each recently active device's probability of being inactive for the week after the cutoff date."""
    result = propensity.device_churn(Shop.at(spark, inputs).launches, parse_day(cut))
    return result.report(f"{resolve_output_path(spark, output)}/device_churn_quality")


def buyer_segments(
    spark: SparkSession, inputs: Location, output: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    result = segments.segment_buyers(
        buyers.build_buyer_profiles(Shop.at(spark, inputs).orders, parse_day(as_of))
    )
    return result.report(f"{resolve_output_path(spark, output)}/segment_centres")


def sku_recommendations(
    spark: SparkSession,
    inputs: Location,
    output: str | None = None,
    cut: str = MODEL_CUTOFF,
) -> DataFrame:
    """Recommend ten SKUs to each buyer based on purchases before the cutoff date."""
    shop = Shop.at(spark, inputs)
    result = recommendations.recommend(
        facts.join_order_lines(shop.orders, shop.lines), parse_day(cut)
    )
    return result.report(f"{resolve_output_path(spark, output)}/recommendation_quality")


def hourly_dau_forecast(
    spark: SparkSession,
    inputs: Location,
    output: str | None = None,
    cut: str = MODEL_CUTOFF,
) -> DataFrame:
    """Forecast hourly active devices for the week after the cutoff date."""
    result = forecast.forecast_week(
        activity.devices_by_hour(Shop.at(spark, inputs).launches), parse_day(cut)
    )
    return result.report(f"{resolve_output_path(spark, output)}/forecast_quality")


def order_anomaly_scores(
    spark: SparkSession, inputs: Location, output: str | None = None
) -> DataFrame:
    """Rank all orders by anomaly score and report the main reason for each score."""
    shop = Shop.at(spark, inputs)
    result = anomalies.score_orders(shop.flagged_orders, shop.lines, shop.logs)
    return result.report(f"{resolve_output_path(spark, output)}/order_trait_bands")
