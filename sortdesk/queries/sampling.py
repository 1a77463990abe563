"""Queries for the dataset splits, cross-validation folds and class weights used in training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.functions.labels import actual_labels
from sortdesk.operators import sampling
from sortdesk.queries.tables import Tables
from sortdesk.schema import LEVEL_TARGETS, TRAIN, VALID


def _read_labelled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("tickets").withColumns(actual_labels())


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balanced weight for each class of each target."""
    return sampling.class_weights(_read_labelled_tickets(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split that assigns exactly 80% of the tickets to training."""
    return sampling.with_subset(_read_labelled_tickets(spark, data_dir)).select(
        "row_id", "subset"
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with exactly 10% of the training tickets held out for validation."""
    split_df = train_test_split(spark, data_dir)
    is_train = F.col("subset") == TRAIN
    is_validation = is_train & sampling.holdout_condition(split_df.where(is_train))
    return split_df.withColumn(
        "subset", F.when(is_validation, VALID).otherwise(F.col("subset"))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's stratified 5-fold and 10-fold assignments for severity and for impact."""
    return sampling.StratifiedFolds(
        _read_labelled_tickets(spark, data_dir), LEVEL_TARGETS
    ).assignments(5, 10)
