"""How far the distributions of the model's features have moved since training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.schemas import FEATURES, SERVING_FEATURES
from wardwatch.sinks.tables import write_and_read

SIDES = ("train", "serving")


def value_counts(training: DataFrame, readings: DataFrame) -> DataFrame:
    """(feature, value, train, serving): how often each side holds each value.

    Nulls, NaN and infinities count as the null value.
    """
    def long(df: DataFrame, source, side: str) -> DataFrame:
        value = lambda c: F.when(F.abs(c) < float("inf"), c)
        pairs = [F.struct(F.lit(f).alias("feature"), value(F.col(source(f)).cast("double")).alias("value")) for f in FEATURES]
        return df.select(F.inline(F.array(*pairs))).groupBy("feature", "value").agg(F.count("*").alias("n")).withColumn("side", F.lit(side))

    both = long(training, lambda f: f, SIDES[0]).union(long(readings, SERVING_FEATURES.__getitem__, SIDES[1]))
    return both.groupBy("feature", "value").agg(*[F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(s) for s in SIDES])


def feature_drift(counts: DataFrame, folder: str) -> DataFrame:
    """One row per feature from ``value_counts``: counts, means and the greatest distance.

    The distance is the Kolmogorov-Smirnov statistic.  Values are sorted in
    ranges, written to ``folder``, and each range starts from the sums of
    those before, so a feature's values are never all in one task.
    """
    spark = counts.sparkSession
    ranged = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
    ranged = write_and_read(ranged, folder)
    sound = ranged.where(F.col("value").isNotNull())
    # One row per feature and range, a few more than there are partitions.
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sound.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in SIDES])
    starts = starts.select("feature", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES])
    totals = ranged.groupBy("feature").agg(
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0)).alias(f"n_{s}") for s in SIDES],
        *[F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)).alias(f"missing_{s}") for s in SIDES],
        *[F.sum(F.col("value") * F.col(s)).alias(f"sum_{s}") for s in SIDES])
    inside = Window.partitionBy("feature", "range").orderBy("value")
    share = lambda s: F.try_divide(F.col(f"{s}_before") + F.sum(s).over(inside), F.col(f"n_{s}"))
    steps = sound.join(F.broadcast(starts), ["feature", "range"]).join(F.broadcast(totals), "feature").select("feature", F.abs(share(SIDES[0]) - share(SIDES[1])).alias("step"))
    distances = steps.groupBy("feature").agg(F.max("step").alias("distance"))
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return features.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *[number(f"n_{s}") for s in SIDES], *[number(f"missing_{s}") for s in SIDES],
        *[F.try_divide(f"sum_{s}", f"n_{s}").alias(f"mean_{s}") for s in SIDES], "distance")
