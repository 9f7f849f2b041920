"""Reading the document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def one_value(name: str, value) -> object:
    """Evaluate ``value`` once per row: a one-element generator the optimizer doesn't copy."""
    return F.explode(F.array(value)).alias(name)
