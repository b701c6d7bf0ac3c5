"""Cached blocks and shuffle outputs can be lost on executor failure; recomputing them must give the same result."""

import pytest

from tests.support import assert_matches_reference_sql, evict_cached_blocks
from tillflow.cli import all_queries
from tillflow.sources import scratch


@pytest.mark.parametrize("name", ["stream_device_sessions", "sku_copurchase_rank"])
def test_result_is_unchanged_after_cache_eviction(spark, small, monkeypatch, name):
    original_compute = scratch._compute
    evicted_rdd_ids = []

    def compute_and_evict(df):
        original_compute(df)
        evicted_rdd_ids.extend(evict_cached_blocks(spark))

    monkeypatch.setattr(scratch, "_compute", compute_and_evict)
    assert_matches_reference_sql(name, all_queries()[name](spark, small), small)
    assert evicted_rdd_ids
