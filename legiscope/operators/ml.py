"""Pledge-fulfilment models: features, a stable hold-out split, trees and forests.

Samples are ``pledge_sample`` rows counted once; rows without ``text_num``
are left out.  Features are ``text_num`` and ``pledge_count``; the label is
``pol_res`` (1 = fulfilled).  Training uses Spark ML, which aggregates split
statistics across partitions, so the training set never has to fit on one
machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.functions import md5_percent

FEATURES = ("text_num", "pledge_count")
LABEL = "pol_res"
TEST_PERCENT = 25
SEED = 42


def samples(pledge_sample: DataFrame, features=FEATURES) -> DataFrame:
    """Distinct sample rows with every feature present."""
    kept = pledge_sample
    for f in features:
        kept = kept.where(F.col(f).isNotNull())
    return kept.dropDuplicates()


def assemble_features(samples_df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """``sample_id``, ``features`` as an array of doubles and ``label`` as a double."""
    return samples_df.select("sample_id",
                             F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
                             F.col(label).cast("double").alias("label"))


def with_split(samples_df: DataFrame, key: str = "sample_id", test_percent: int = TEST_PERCENT) -> DataFrame:
    """Adds ``is_test``: MD5 of the key's text, first 8 hex digits mod 100 < percent.

    The split depends only on the key, so it is identical under any
    partitioning, ordering or re-run.
    """
    return samples_df.withColumn("is_test", md5_percent(key) < test_percent)


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{f}_d" for f in features], outputCol="features_vec")


def _prepared(df: DataFrame, features, label: str) -> DataFrame:
    cols = [F.col(f).cast("double").alias(f"{f}_d") for f in features]
    return df.select("*", *cols, F.col(label).cast("double").alias("label_d"))


def fit_tree(train: DataFrame, max_depth: int = 3, features=FEATURES, label: str = LABEL,
             seed: int = SEED, max_bins: int = 256) -> PipelineModel:
    """A classification tree (gini) of depth at most ``max_depth``.

    ``max_bins`` quantile bins per feature set how finely split thresholds
    are placed; the histogram aggregate grows only linearly with it.
    """
    tree = DecisionTreeClassifier(featuresCol="features_vec", labelCol="label_d",
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)
    return Pipeline(stages=[_assembler(features), tree]).fit(_prepared(train, features, label))


def fit_forest(train: DataFrame, num_trees: int = 50, max_depth: int = 5, features=FEATURES,
               label: str = LABEL, seed: int = SEED) -> PipelineModel:
    """A random forest classifier as an alternative to the single tree."""
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="label_d",
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[_assembler(features), forest]).fit(_prepared(train, features, label))


def predict(model: PipelineModel, df: DataFrame, features=FEATURES, label: str = LABEL,
            keep=("sample_id",)) -> DataFrame:
    """Score rows: the kept columns, ``label`` and ``prediction`` as integers."""
    scored = model.transform(_prepared(df, features, label))
    return scored.select(*keep, F.col(label).cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"))


def tree_depth(model: PipelineModel) -> int:
    return model.stages[-1].depth


def evaluate(predictions: DataFrame) -> DataFrame:
    """Confusion counts per (label, prediction) and the overall accuracy on every row.

    Accuracy is a scalar subquery over the same predictions.
    """
    accuracy = predictions.select(
        F.avg((F.col("label") == F.col("prediction")).cast("double"))).scalar()
    return (predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("accuracy", accuracy))
