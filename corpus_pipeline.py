"""Convert a raw corpus to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, data_dir)``, where ``docs`` is the previous stage's output and
``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the
last preserve the columns of ``docs``. Every stage treats null text as empty, never truncates
text, processes rows with a null id normally, and returns empty output for empty input.

Usage: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from plumbline import build_session
from plumbline.llm import bpe
from plumbline.llm.batches import limit_arrow_batch_size
from plumbline.llm.decontamination import drop_contaminated
from plumbline.llm.queries import byte_ranks, secret_ledger, toxicity_model
from plumbline.llm.secret_scan import redact_secrets
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.llm.toxicity import drop_toxic
from plumbline.operators.frames import ensure_parallelism
from plumbline.queries.inputs import table
from plumbline.sources.tables import snapshot


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows scored 0.5 or higher by a toxicity classifier trained on the labels.

    Duplicate rows are kept or dropped together. Without training labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(ensure_parallelism(docs), toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest id.

    Texts with no words form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark passage. Duplicate rows are kept or dropped together."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, including duplicates."""
    return redact_secrets(docs, secret_ledger(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and decoded ``text`` per row, keeping duplicates."""
    limit_arrow_batch_size(spark)
    return bpe.round_trip(docs, byte_ranks()).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "string(decoded) AS text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize the corpus, materializing results to Parquet between stages."""
    docs = table(spark, data_dir, "documents")
    *cleaning_stages, (_, encoding_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = snapshot(stage(spark, docs, data_dir))
    return encoding_stage(spark, docs, data_dir)


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(build_session(), folder).write.parquet(output)
