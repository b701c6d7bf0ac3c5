"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes a Spark session and the folder, which must contain ``<name>.parquet`` for each table it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    crc32,
    length,
    sha1,
    size,
    struct,
    transform,
)

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.embeddings import find_embedding_groups
from tillflow.llm.jaccard import find_jaccard_groups
from tillflow.llm.mixing import plan_mix
from tillflow.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality,
    score_quality,
)
from tillflow.llm.rows import checkpoint_to_storage
from tillflow.llm.tokens import count_tokens, tokenizer_path
from tillflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillflow.llm.warc import read_archives, write_archives
from tillflow.operators.joins import lookup_join
from tillflow.session import apply_defaults
from tillflow.sources.scratch import create_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# DuckDB reference query for the expected output of ``warc_round_trip``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a corpus folder on any file system that Spark supports."""
    apply_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return crc32(col(id_col).cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a model on ``documents`` and the ``toxic`` flag in ``labels``."""
    return fit_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a model on ``documents`` and the ``quality`` flag in ``labels``, excluding the holdout set."""
    return fit_quality(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels").filter(~held_out()),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with round-robin source weights 5, 2, 1."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group and near-duplicate count, at Jaccard similarity 0.75 on five-word shingles."""
    return find_jaccard_groups(read_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag."""
    toxicity = score_toxicity("text", train_toxicity_model(spark, folder)).alias(
        "graded"
    )
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", toxicity)
        .select("doc_id", "graded.*")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    score = score_quality("text", train_quality_model(spark, folder)).alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's group and neighbour count at cosine similarity 0.95, and whether to keep it."""
    return find_embedding_groups(read_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    results = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    closest = array_min(
        transform(
            "matches", lambda m: struct(m["edits"].alias("e"), m["item_id"].alias("id"))
        )
    )
    n_items = size("matches").cast("long").alias("n_items")
    return results.select(
        "doc_id",
        "contaminated",
        n_items,
        closest["id"].alias("item_id"),
        closest["e"].alias("edits"),
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``archives`` (default: a scratch path), read them back and return their metadata."""
    archives = archives or create_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    records = read_archives(spark, archives).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce("refers_to", "record_id").alias("holder"),
    )
    records = checkpoint_to_storage(records, "records")
    responses = records.filter("record_type = 'response'")
    payloads = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    return responses.unionByName(
        lookup_join(revisits, payloads, "holder"), allowMissingColumns=True
    ).drop("holder")


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the limit. ``tokenizers`` is the vocabulary folder."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(VOCABULARY, tokenizers)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
