"""Measurement sample files: headed CSVs of the five measures, any column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The measures a sample file carries, in the order they are returned.
SAMPLE_MEASURES = ("temperature", "humidity", "humidity_ratio", "light", "co2")


def read_measurement_samples(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """Read a headed CSV file or folder of measurement samples as floats.

    Columns are bound by header name, so files with reordered headers read
    the same; a missing or non-numeric cell gives null.  ``label`` tags every
    row with the sample set it came from (for example 'occupied').
    """
    raw = spark.read.option("header", True).csv(path)
    by_name = {c.strip().lower(): c for c in raw.columns}
    cols = [(F.col(f"`{by_name[m]}`").try_cast("float") if m in by_name else F.lit(None).cast("float")).alias(m) for m in SAMPLE_MEASURES]
    if label is not None:
        cols.insert(0, F.lit(label).alias("sample"))
    return raw.select(*cols)
