import pytest

from tests.llm.support import get_physical_plan
from tillflow.llm import rows
from tillflow.session import setting


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (10, False)])
def test_excludes_same_ids_with_and_without_broadcast_join(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEY_BYTES", limit)
    documents = spark.range(6).selectExpr("'w' AS `a.b`", "id AS doc_id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = rows.exclude_ids(
            documents,
            spark.createDataFrame([(1,), (1,), (4,), (9,), (None,)], "doc_id long"),
        )
        assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == is_broadcast
        assert sorted(map(tuple, result_df.collect())) == [
            ("w", 0),
            ("w", 2),
            ("w", 3),
            ("w", 5),
        ]
