"""Jobs that train and evaluate pledge-fulfilment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import ml
from legiscope.session import configure, job_dir
from legiscope.sources.sinks import write_parquet
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests) for the deterministic steps.
SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM pledge_sample WHERE text_num IS NOT NULL),
split AS (SELECT *, ('0x' || substr(md5(sample_id::VARCHAR), 1, 8))::BIGINT % 100 < 25 AS is_test FROM s)
"""

ASSEMBLE_FEATURES_SQL = SAMPLES_SQL + """
SELECT sample_id, [text_num::DOUBLE, pledge_count::DOUBLE] AS features, pol_res::DOUBLE AS label FROM s
"""

SPLIT_TRAIN_TEST_SQL = SAMPLES_SQL + "SELECT sample_id, is_test FROM split"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ml.samples(read_table(spark, tables_dir, "pledge_sample"))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.with_split(_samples(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector and label of every distinct sample."""
    return ml.assemble_features(_samples(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable hold-out flag of every distinct sample."""
    return _split(spark, tables_dir).select("sample_id", "is_test")


def fit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-3 tree fitted on the training samples, with its training predictions."""
    train = _split(spark, tables_dir).where(~F.col("is_test"))
    model = ml.fit_tree(train, max_depth=3)
    return ml.predict(model, train)


def pledge_fulfilment_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a depth-3 tree, score the held-out samples and evaluate.

    Saves the fitted model and the confusion report; returns the
    held-out predictions read back from what was written.
    """
    split = _split(spark, tables_dir)
    model = ml.fit_tree(split.where(~F.col("is_test")), max_depth=3)
    out = out_dir or job_dir(spark, "pledge_fulfilment_tree")
    model.write().save(f"{out}/model")
    write_parquet(ml.predict(model, split.where(F.col("is_test"))), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_parquet(ml.evaluate(predictions), f"{out}/evaluation")
    return predictions


def predict_fulfilment(spark: SparkSession, tables_dir: str, current_term: int = 21) -> DataFrame:
    """Score the current term's members with a tree trained on earlier terms."""
    samples = _samples(spark, tables_dir)
    model = ml.fit_tree(samples.where(F.col("age") < current_term), max_depth=3)
    return ml.predict(model, samples.where(F.col("age") == current_term), keep=("sample_id", "member_no"))


def evaluate_predictions(spark: SparkSession, tables_dir: str, predictions: DataFrame) -> DataFrame:
    """Confusion counts and accuracy of scored test samples."""
    configure(spark)
    return ml.evaluate(predictions)


def held_out_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out samples (all columns)."""
    return _split(spark, tables_dir).where(F.col("is_test"))


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random forest fitted on the training samples, scoring the held-out ones."""
    split = _split(spark, tables_dir)
    model = ml.fit_forest(split.where(~F.col("is_test")))
    return ml.predict(model, split.where(F.col("is_test")))
