"""Training/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import col, md5_bucket
from panelkit.vocabulary import NUM_FOLDS, SPLIT_SEED, TRAIN_PERCENT


def split_label(key: str, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT):
    """'train' when md5("<seed>:" || key) mod 100 is below ``train_percent``, else 'test'."""
    bucket = md5_bucket(col(key), f"{seed}:", 100)
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, key: str, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of ``key``: same answer on any partitioning, and repeated
    keys always fall on the same side."""
    labelled = df.withColumn("__side", split_label(key, seed, train_percent))
    train = labelled.where(F.col("__side") == "train").drop("__side")
    test = labelled.where(F.col("__side") == "test").drop("__side")
    return train, test


def with_folds(
    df: DataFrame,
    key: str,
    seed: int = SPLIT_SEED,
    folds: int = NUM_FOLDS,
    fold_col: str = "fold",
) -> DataFrame:
    """Add ``fold`` = md5("<seed>:fold:" || key) mod ``folds``, for CrossValidator's foldCol."""
    return df.withColumn(fold_col, md5_bucket(col(key), f"{seed}:fold:", folds))


def random_split(
    df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Seeded random split with no key, as a plain ``randomSplit``.

    The draw depends on how ``df`` is partitioned, so the same seed can give
    different sides after a repartition; prefer :func:`train_test_split`
    whenever rows have a key.
    """
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test
