"""Verify that skew handling preserves query results by lowering the hot-key thresholds."""

import pytest

from tests.awkward import EdgeCaseDataset
from tests.support import PipelineHarness, assert_matches_reference_sql
from tillflow.cli import all_queries
from tillflow.operators import joins, skew

QUERIES = [
    "list_price_markdown",
    "channel_revenue_attribution",
    "buyer_rfm_scores",
    "topic_delivery_audit",
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "hot_limit", lambda rows, partitions: 3)
        patch.setattr(joins, "SHORT_HISTORY", 3)
        yield EdgeCaseDataset(seed=3, in_order=False).deliver(
            PipelineHarness(spark, tmp_path_factory.mktemp("hot"))
        )


@pytest.mark.parametrize("name", QUERIES)
def test_skew_handling_matches_reference_sql(side_by_side, awkward, name):
    side_by_side(
        lambda spark, name: assert_matches_reference_sql(
            name, all_queries()[name](spark, awkward), awkward
        )
    )
