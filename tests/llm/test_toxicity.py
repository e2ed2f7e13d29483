"""Tests for the toxicity classifier. The small test cases use placeholders for toxic words."""

import math
import zlib

import numpy as np
import pytest

from plumbline.llm.queries import toxicity_scores
from plumbline.llm.toxicity import (
    Ftrl,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_sample_table
from tests.support import assert_same_rows, collect_by_key, create_df, rows


def labels(spark, label_rows):
    return create_df(spark, "doc_id long, toxic int", label_rows)


def around(phrase, seed):
    return f"{random_text(10, seed)} {phrase} {random_text(10, seed + 100_000)}"


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, around("grumble" if n % 4 == 0 else "", n)) for n in range(100, 500)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in doc_rows]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (8, 0), (8, 0), (999, 1)]
    return train(
        documents(spark, [*doc_rows, *EDGE_CASE_ROWS]),
        labels(spark, [*label_rows, *edge_case_labels]),
    )


def test_ftrl_updates_match_published_algorithm():
    config = TrainingConfig(alpha=0.3, beta=0.7, l1=0.4, l2=0.2)
    rng = np.random.default_rng(0)
    learner = Ftrl(6, config)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        thresholded = 0 if abs(z[i]) <= 0.4 else z[i] - math.copysign(0.4, z[i])
        return -thresholded / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)

    for _ in range(200):
        slots, values = rng.choice(6, 3, replace=False), rng.random(3)
        label = int(0 in slots)
        weights = [compute_weight(i) for i in slots]
        learner.update(slots, values, label, 1.0)
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, value, w in zip(slots, values, weights):
            gradient = error * value
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * w
            )
            n[i] += gradient**2
    assert learner.weights(np.arange(6)) == pytest.approx(
        list(map(compute_weight, range(6))), abs=1e-4
    )


def test_skip_grams_distinguish_word_order(spark):
    def make_text(n):
        first, last = ("you", "grumble") if n % 2 else ("grumble", "you")
        return around(f"{first} {random_text(1 + n // 2 % 2, n + 7)} {last}", n)

    docs = documents(spark, [(n, make_text(n)) for n in range(700)])
    trained = train(docs, labels(spark, [(n, n % 2) for n in range(600)]))
    predictions = collect_by_key(
        score_toxicity(docs, trained), "doc_id", "int(score >= 0.5)"
    )
    assert [predictions[n] for n in range(600, 700)] == [n % 2 for n in range(600, 700)]


def test_model_is_sparse_and_round_trips_through_parquet(spark, model, tmp_path):
    assert 0 < len(model.slots) < 50
    model.to_frame(spark).write.parquet(str(tmp_path / "model"))
    loaded = ToxicityModel.from_frame(spark.read.parquet(str(tmp_path / "model")))
    assert sorted(zip(loaded.slots, loaded.weights)) == sorted(
        zip(model.slots, model.weights)
    )


def test_scores_all_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic = [(9, f"{random_text(60)} GRUMBLE!"), (None, "grumble")]
    docs = documents(spark, [*EDGE_CASE_ROWS, *toxic])
    scores = [score for _, score in rows(score_toxicity(docs, model))]
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert_same_rows(
        rows(drop_toxic(docs, model)), rows(documents(spark, EDGE_CASE_ROWS))
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_model_trained_without_labels_drops_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained = train(docs, labels(spark, []))
    assert set(rows(score_toxicity(docs, untrained), "score")) == {(0.5,)}
    assert drop_toxic(docs, untrained).count() == len(EDGE_CASE_ROWS)


def test_capped_training_sample_does_not_depend_on_partitioning(spark):
    docs = documents(
        spark, [(n, around("grumble" * (n % 9 == 0), n)) for n in range(300)]
    )
    labels_df = labels(spark, [(n, int(n % 9 == 0)) for n in range(300)])
    config = TrainingConfig(max_rows=80)
    first = train(docs, labels_df, config)
    second = train(docs.repartition(5), labels_df, config)
    assert (
        first.weights.tolist()
        == second.weights.tolist()
        != train(docs, labels_df).weights.tolist()
    )


def test_held_out_accuracy(spark, large_tables):
    results_by_id = {
        doc_id: rest for doc_id, *rest in rows(toxicity_scores(spark, large_tables))
    }
    assert all(
        row[0] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in results_by_id.items()
    )
    label_rows = read_sample_table(large_tables, "labels", "doc_id", "toxic")
    held_out = [(n, toxic) for n, toxic in label_rows if results_by_id[n][0]]
    assert np.mean([results_by_id[n][2] for n, toxic in held_out if toxic]) > 0.8
    assert np.mean([results_by_id[n][2] for n, toxic in held_out if not toxic]) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    spark.read.parquet(f"{small_tables}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = [
        (n, toxic if zlib.crc32(str(n).encode()) % 5 else 1 - toxic)
        for n, toxic in read_sample_table(small_tables, "labels", "doc_id", "toxic")
    ]
    labels(spark, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, small_tables)
    )
