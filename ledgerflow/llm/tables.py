"""Helpers the text operators share: reading tables, storing steps, row keys and folds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_key(text: Column) -> Column:
    """Digest that stands for a text in joins, so that texts are not shuffled; NULL counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold``; false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
