"""Test the operators' cluster requirements: shared storage and tolerance of executor loss."""

import os
import pickle
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.support import repeated_losses
from tillflow.llm import queries
from tillflow.llm.__main__ import parse_arguments, save_result
from tillflow.llm.quality import QualityModel
from tillflow.llm.rows import ARROW_BATCH_BYTES, limit_arrow_batch_size


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.source_mix, queries.warc_round_trip]
)
def test_query_recovers_from_shuffle_output_loss(spark, small, query):
    expected = sorted(query(spark, small).collect())
    with repeated_losses(spark, seconds_between=1):
        assert sorted(query(spark, small).collect()) == expected


def test_cli_saves_result_and_cleans_up_temp_tables(spark, small, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    save_result(
        spark,
        parse_arguments(
            ["embedding_dedup", "--input", small, "--save", f"{tmp_path}/groups"]
        ),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/groups").count()
        == queries.read_table(spark, small, "embeddings").count()
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    pickled_scorer = cloudpickle.dumps(
        QualityModel.untrained(np.random.default_rng(0)).score, pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, pyarrow, sys; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a']))[0])"
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script],
            input=pickled_scorer,
            cwd=tmp_path,
            env=clean_env,
        )
        == b"0.5\n"
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    text_length = ARROW_BATCH_BYTES // 8
    limit_arrow_batch_size(session)
    texts_df = session.range(40, numPartitions=1).selectExpr(
        f"rpad(string(id), {text_length}, 'x') AS text"
    )
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) >= 40 * text_length
        and max(batch_sizes) <= ARROW_BATCH_BYTES + 2 * text_length
    )
