"""Occupancy from the sensors that still work.

A forest learns from training rows in which features are hidden, so one model
serves readings that lack any of them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.model import fit_forest, predict
from wardwatch.schemas import FEATURES, LABEL, SERVING_FEATURES

#: Stands for a hidden feature; below any real value, so that a split can set it apart.
HIDDEN = -1e6
#: Sets of hidden features as bits: each single feature, and those of several but not all.
ALL = (1 << len(FEATURES)) - 1
SINGLE = [1 << i for i in range(len(FEATURES))]
SEVERAL = [bits for bits in range(1, ALL) if bits not in SINGLE]
#: Sets of several hidden features that each training row is used with.
SEVERAL_PER_ROW = 3
TREES = 40


def hide_features(rows: DataFrame, hidden: F.Column) -> DataFrame:
    """``rows`` with ``HIDDEN`` in place of the features whose bits ``hidden`` has set."""
    shown = {f: F.when(hidden.bitwiseAND(1 << i) != 0, HIDDEN).otherwise(F.col(f).cast("double")) for i, f in enumerate(FEATURES)}
    return rows.withColumns(shown)


def fit_outage_forest(train: DataFrame) -> PipelineModel:
    """A forest fitted on complete labelled rows, each with every single feature hidden and some sets of several."""
    several = F.array(*map(F.lit, SEVERAL))
    chosen = [several[F.pmod(F.xxhash64("date", F.lit(i)), F.lit(len(SEVERAL))).cast("int")] for i in range(SEVERAL_PER_ROW)]
    cases = train.select("date", *FEATURES, LABEL, F.explode(F.array(*map(F.lit, SINGLE), *chosen)).alias("hidden"))
    return fit_forest(hide_features(cases, F.col("hidden")), numTrees=TREES)


def predict_partial(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """``readings`` that lack some but not all features, with their predicted class."""
    names = [SERVING_FEATURES[f] for f in FEATURES]
    lacking = sum(F.col(n).isNull().cast("int") for n in names)
    some = readings.where((lacking > 0) & (lacking < len(names)))
    shown = {f"_{f}": F.coalesce(F.col(n).cast("double"), F.lit(HIDDEN)) for f, n in zip(FEATURES, names)}
    return predict(model, some.withColumns(shown), {f: f"_{f}" for f in FEATURES}).drop(*shown)
