"""Occupancy model operators: features, seeded split, random forest, metrics.

The model is an MLlib ``PipelineModel`` of a ``VectorAssembler`` over named
features and a ``RandomForestClassifier``.  Features are bound by name, so a
serving table only has to rename its columns to the training names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.schemas import FEATURES, LABEL, SERVING_FEATURES, SPLIT_SEED, TEST_THRESHOLD
from wardwatch.session import checkpoint_root

# Forest settings: 100 bootstrapped Gini trees trying 2 of the 5 features per
# split.  Depth and bins bound the size of each tree; they are parameters.
# Node ids are cached between levels (checkpointed to the shared checkpoint
# folder every 10 levels) instead of being recomputed from the root.
FOREST_PARAMS = {
    "numTrees": 100,
    "impurity": "gini",
    "bootstrap": True,
    "featureSubsetStrategy": "2",
    "maxDepth": 11,
    "maxBins": 32,
    "maxMemoryInMB": 2048,
    "cacheNodeIds": True,
    "checkpointInterval": 10,
    "seed": 42,
}

# A training row is held in memory with its number of draws and its node in
# every tree, so a partition's size depends on the number of trees.
PARTITION_BYTES, ROW_BYTES, TREE_BYTES = 500_000_000, 300, 11


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows with no null feature (and no null label when ``label`` is given)."""
    cond = F.lit(True)
    for c in list(features) + ([label] if label else []):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def is_test_row(key: Column | str, seed: int = SPLIT_SEED, threshold: str = TEST_THRESHOLD) -> Column:
    """Seeded hash split: true for about 10% of keys, the same on every run.

    The first 8 hex digits of md5('<seed>|<key>') are compared with
    ``threshold``; a null key is never a test row.  Depends only on the key,
    not on partitioning or row order.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}|"), key.cast("string"))), 1, 8)
    return F.coalesce(digest < F.lit(threshold), F.lit(False))


def with_split(df: DataFrame, key: str = "date", out_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' or 'train' by the seeded hash of ``key``."""
    return df.withColumn(out_col, F.when(is_test_row(key), "test").otherwise("train"))


def forest_pipeline(features: Sequence[str] = FEATURES, label_col: str = "label", **params) -> Pipeline:
    """Assembler over the named features followed by the random forest."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label_col, **{**FOREST_PARAMS, **params})
    return Pipeline(stages=[assembler, forest])


def spread(data: DataFrame, trees: int) -> DataFrame:
    """``data`` in enough partitions to train ``trees`` trees on all cores and within ``PARTITION_BYTES`` each.

    Not in more: every partition sends statistics of all tree nodes.
    """
    rows = PARTITION_BYTES // (ROW_BYTES + TREE_BYTES * trees)
    wanted = max(data.sparkSession.sparkContext.defaultParallelism, -(-data.count() // rows))
    return data.repartition(wanted) if data.rdd.getNumPartitions() < wanted else data


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, **params) -> PipelineModel:
    """Fit the occupancy forest; the training input is persisted while fitting."""
    checkpoint_root(train.sparkSession)
    data = train.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("label"))
    data = spread(data, params.get("numTrees", FOREST_PARAMS["numTrees"]))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(features, **params).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, rename: Mapping[str, str] | None = None, out_col: str = "prediction", features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the predicted class (int 0/1); null when any feature is null.

    ``rename`` maps model feature names to the columns of ``df`` that serve
    them (for readings, ``light`` is served by ``light_level``).  The model's
    own assembler then binds the features by name.  Columns of ``df`` are
    returned unchanged; scoring works on batch and streaming frames alike.
    """
    rename = dict(rename or {f: f for f in features})
    kept = [(c, f"_in{i}") for i, c in enumerate(df.columns)]
    work = df.select(*[F.col(f"`{c}`").alias(t) for c, t in kept],
                     *[F.col(rename[f]).cast("double").alias(f) for f in features])
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(work)
    prediction_col = model.stages[-1].getPredictionCol()
    return scored.select(*[F.col(t).alias(c) for c, t in kept],
                         F.when(complete, F.col(prediction_col).cast("int")).alias(out_col))


def predict_readings(model: PipelineModel, readings: DataFrame, out_col: str = "prediction") -> DataFrame:
    """Score stored readings: features read by name from the reading columns."""
    return predict(model, readings, SERVING_FEATURES, out_col)


def class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", extra: Sequence[Column] = (), by: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN, TN and precision, recall and F1 of class 1 in one aggregation.

    A ratio whose denominator is 0 is 0.  Rows with a null label or prediction
    count in none of the four cells.  ``extra`` aggregates are computed in the
    same pass and returned first.  With ``by``, there is one row per group.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    counts = df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        *extra,
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    names = [c for c in counts.columns if c not in ("tp", "fp", "fn", "tn")]
    return counts.select(
        *names, "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
