"""Compare queries that have exact expected results against reference SQL."""

import json
from decimal import Decimal

import pytest

from tests.awkward import EdgeCaseDataset
from tests.support import PipelineHarness, collect_sorted_rows, collect_sql_rows
from tillflow.cli import all_queries
from tillflow.queries import feeds


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    return EdgeCaseDataset(seed=1, in_order=False).deliver(
        PipelineHarness(spark, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_cdc_routing_preserves_payload_fields_and_values(spark, folder):
    def parse_payloads(rows):
        return [(*row[:-1], json.loads(row[-1], parse_float=Decimal)) for row in rows]

    reference_sql = """
        SELECT seq, arrived_at, 'ODS_' || upper(table_name), change_type, data FROM envelopes WHERE outcome = 'routed'
    """
    assert parse_payloads(
        collect_sorted_rows(feeds.cdc_route_job(spark, folder))
    ) == parse_payloads(collect_sql_rows(folder, reference_sql))
