"""Inputs and joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def wide_hash(value: Column, name: str) -> list[Column]:
    """A 128-bit hash as two long columns, wide enough to stand for the value in joins."""
    return [F.xxhash64(value).alias(f"{name}_a"), F.xxhash64(F.lit(name), value).alias(f"{name}_b")]


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id, text`` and ``more`` with ``text_key``, which tells rows of one or no ``doc_id`` apart."""
    return docs.select("doc_id", "text", *more, F.xxhash64("text").alias("text_key"))


def join_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id`` (null equals null) and ``text_key``, keeping those of ``left``."""
    right = right.withColumnsRenamed({"doc_id": "right_doc_id", "text_key": "right_text_key"})
    same = left["doc_id"].eqNullSafe(right["right_doc_id"]) & (left["text_key"] == right["right_text_key"])
    return left.join(right, same, how).drop("right_doc_id", "right_text_key")
