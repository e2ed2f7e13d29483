"""Read the catalogue of SQL models from a project directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_model_files(spark: SparkSession, models_dir: str) -> DataFrame:
    """Recursively read ``.sql`` files, returning ``model_name`` and ``model_sql`` for each."""
    reader = spark.read.options(pathGlobFilter="*.sql", recursiveFileLookup=True)
    return reader.text(models_dir, wholetext=True).selectExpr(
        "left(_metadata.file_name, length(_metadata.file_name) - length('.sql')) AS model_name",
        "value AS model_sql",
    )
