"""Tests that jobs that persist data return the same rows when each task reading the input fails once."""

import os
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import functions as F

from plumbline import build_session
from plumbline.llm.capture_index import build_capture_index
from plumbline.llm.decontamination import mark_contaminated
from plumbline.llm.queries import byte_encoder
from plumbline.llm.secret_scan import redact_secrets
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.token_files import read_token_files, write_token_files
from plumbline.llm.warc import read_warc, write_warc
from plumbline.session import run_in_parallel, new_shared_path
from tests.llm.corpus import random_text
from tests.support import create_df, rows

# The passwords are synthetic test data.
TEXTS = [
    (n, f"{random_text(40, n % 50)} password=made-up-{n % 50}") for n in range(120)
]


def token_files(spark, docs):
    output_dir = new_shared_path(spark, "tokens")
    write_token_files(docs, output_dir, byte_encoder(), end_id=2)
    return rows(read_token_files(spark, output_dir))


def archives(spark, docs):
    output_dir = new_shared_path(spark, "archives")
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    write_warc(pages, output_dir, F.timestamp_seconds("page_id"))
    capture_index = build_capture_index(read_warc(spark, output_dir, payloads=False))
    return rows(
        capture_index, "position", "capture.payload_digest", "capture.refers_to"
    )


def redacted(spark, docs):
    return rows(redact_secrets(docs, new_shared_path(spark, "ledger")))


def near_duplicates(spark, docs):
    return rows(near_duplicate_groups(docs))


def leaks(spark, docs):
    return rows(
        mark_contaminated(
            docs, create_df(spark, "item_id long, text string", TEXTS[:3])
        )
    )


JOBS = (token_files, archives, redacted, near_duplicates, leaks)


def run_jobs(spark, docs):
    return run_in_parallel(spark, *(partial(job, spark, docs) for job in JOBS))


def run_jobs_with_deaths(path, graves):
    """Run the jobs with injected task failures, writing one marker file per failure to `graves`.

    Must run in a separate process because the shared test session does not retry tasks.
    """

    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (graves / str(TaskContext.get().taskAttemptId())).touch()
            os._exit(1)

    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs = spark.read.parquet(path)
        return run_jobs(spark, docs.mapInArrow(crash_on_first_attempt, docs.schema))


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    path = str(tmp_path / "documents")
    marker_dir = tmp_path / "graves"
    marker_dir.mkdir()
    create_df(spark, "doc_id long, text string", TEXTS).repartition(2).write.parquet(
        path
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retried = pool.submit(run_jobs_with_deaths, path, marker_dir)
        baseline = run_jobs(spark, spark.read.parquet(path))
        assert retried.result() == baseline
    assert list(map(len, baseline)) == [len(TEXTS)] * len(JOBS)
    assert len(list(marker_dir.iterdir())) >= 2 * len(JOBS)
