"""Tests for the pipeline from raw corpus to token IDs. The toxic word and credential are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, create_df, rows

LEAKED_TEXT = random_text(25, seed=50)
TOXIC_DOCS = [(n, f"{random_text(30, n)} grumble") for n in range(100, 130)]
CLEAN_DOCS = [(n, random_text(30, n)) for n in range(200, 290)]
DEFECTIVE_DOCS = [
    (300, random_text(30, 200).upper()),
    (301, f"{random_text(30, 301)} {LEAKED_TEXT}"),
    (302, f"{random_text(30, 302)} password: madeup123"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [*((n, 1) for n, _ in TOXIC_DOCS), *((n, 0) for n, _ in CLEAN_DOCS)]
    tables_by_name = {
        "documents": documents(
            spark, [*EDGE_CASE_ROWS, *TOXIC_DOCS, *CLEAN_DOCS, *DEFECTIVE_DOCS]
        ),
        "labels": create_df(spark, "doc_id long, toxic int", label_rows),
        "benchmark": create_df(
            spark, "item_id long, text string", [(0, LEAKED_TEXT), (None, None)]
        ),
    }
    for name, table in tables_by_name.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_tokenized_output_reflects_every_cleaning_stage(spark, tables):
    distinct = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()}
    redacted = (302, f"{random_text(30, 302)} password: [REDACTED]")
    result = run(spark, tables)
    assert_same_rows(
        rows(result, "doc_id", "text"), [(1, ""), *distinct, *CLEAN_DOCS, redacted]
    )
    assert result.filter(
        "n_tokens <> size(ids) OR (n_tokens = 0) <> (text = '')"
    ).isEmpty()


@pytest.mark.parametrize("name", dict(STAGES[:-1]))
def test_cleaning_stage_passes_edge_case_rows_through_unchanged(spark, tables, name):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = dict(STAGES)[name](spark, docs, tables)
    expected = rows(docs)
    if name == "simhash_near_dedup":
        expected = {row for row in expected if row[0] == 1 or (row[1] or "").strip()}
    assert result.dtypes == docs.dtypes
    assert_same_rows(rows(result), expected)


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, tables, name):
    assert rows(dict(STAGES)[name](spark, documents(spark, []), tables)) == []
