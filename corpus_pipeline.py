"""Build a training mix: filter out toxic, low-quality, near-duplicate and contaminated documents, then mix sources.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, which holds the labelled
examples and the benchmark. Every stage except the last returns a subset of its input rows unchanged, including any
extra columns. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.jaccard import drop_near_duplicates
from tillflow.llm.mixing import mix_corpus
from tillflow.llm.quality import drop_low_quality
from tillflow.llm.queries import (
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
    train_toxicity_model,
)
from tillflow.llm.rows import checkpoint_to_storage
from tillflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than clean. Rows are scored independently; null text is treated as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Rows are scored independently; null text is treated as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group. Texts with no words are kept; null IDs are dropped."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents matching a benchmark passage. Rows are checked independently; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, numbered in ``copy``. Documents with no words or a null ID are excluded."""
    return mix_corpus(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
