"""Shared inputs for query plans."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.scoring import with_health
from crankwatch.sources.tables import read_readings, read_specs


def read_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings and score them using the sensor specs in the same directory."""
    return with_health(read_readings(spark, data_dir), read_specs(spark, data_dir))
