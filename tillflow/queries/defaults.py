"""Default parameter values for queries."""

from pyspark.sql import SparkSession

from tillflow.sources.scratch import create_scratch_path
from tillflow.streaming.runs import Run

# The dashboard's reporting date, also the date at which incremental examples split the history.
REPORT_DAY = "2024-01-15"
# The reference date for age and recency calculations.
AS_OF = "2024-01-31"
# The first day of the models' one-week prediction window.
MODEL_CUTOFF = "2024-01-24"
# A timestamp within the largest evening traffic peak.
PEAK_TIME = "2024-01-15 20:00:10"


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return str(output) if output else create_scratch_path(spark, "output")


def get_or_create_run(spark: SparkSession, run: Run | None) -> Run:
    return run or Run.one_off(spark)
