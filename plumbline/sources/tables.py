"""Read and write Parquet tables on any Spark filesystem. Only tables we own are overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from plumbline.functions.sql import to_ddl
from plumbline.operators.frames import empty_frame
from plumbline.records import Schema
from plumbline.session import create_scratch_folder
from plumbline.sources.files import claim_output_path, exists

DATE_WRITE_PARALLELISM = 32
BATCH_BYTES = 256 * 1024**3


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame with ``schema`` if it is missing."""
    if not exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def create_file_stream_reader(
    spark: SparkSession, schema: Schema, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files.

    A backlog is processed in micro-batches of about ``batch_bytes``, with a checkpoint after each.
    """
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def overwrite_table(df: DataFrame, path: str, **write_options: str | int) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, but for wide rows: Parquet allows column pruning and file skipping."""
    path = f"{create_scratch_folder(df.sparkSession, 'snapshot')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    claim_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def overwrite_date_partitions(df: DataFrame, path: str, date_col: str) -> None:
    """Overwrite small date partitions in parallel, since creating many small files is slow."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    overwrite_partitions(
        df.repartition(min(cores, DATE_WRITE_PARALLELISM), date_col), path, date_col
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer for jobs that skip already written rows on restart.

    Each task commits its own files. The default committer stages them in a directory shared by all
    appends, so a restarted job would also commit a killed job's files and create duplicates.
    """
    return df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` without materializing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and register it as the temp view ``name``."""
    return publish_view(overwrite_table(df, path), name)
