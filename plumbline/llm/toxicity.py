"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Per-feature learning rates handle
widely varying word frequencies, and L1 regularization keeps uninformative weights at exactly
zero. The resulting model is sparse and cheap to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import (
    apply_to_text,
    to_list_array,
    is_run_start,
    owners,
    segment_sums,
)
from plumbline.llm.narrow_tables import materialize
from plumbline.llm.words import hash_tokens, masked_hashes
from plumbline.operators.frames import union_all
from plumbline.operators.ranking import get_first_rows

# Unigrams, bigrams, and skip-grams with a gap of one or two words. Each has its own slot range.
NGRAM_MASKS = ("1", "11", "101", "1001")
HASH_BITS = 20
BIAS_SLOT = len(NGRAM_MASKS) << HASH_BITS

# Word pairs outnumber unigrams and are mostly noise, so a nonzero weight requires more evidence.
PAIR_VALUE = 0.3
BIAS_VALUE = 3.0
# Feature values decay slowly with the distinct word count, so length alone does not drive scores.
TYPICAL_WORDS = 256
FEWEST_WORDS = 32
LENGTH_DAMPING = 0.25

CLEAN_PER_TOXIC = 3
THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-Proximal hyperparameters and training sample limits.

    The sample holds at most ``max_rows`` labeled documents, with a quarter of that limit reserved
    for toxic ones, and at most ``max_features`` features in total, at four bytes each.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    passes: int = 5
    max_rows: int = 20_000
    max_features: int = 32_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of at most ``BIAS_SLOT + 1`` hash slots and their nonzero weights."""

    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_frame(cls, weights_df: DataFrame) -> ToxicityModel:
        """Load a model from a DataFrame with ``slot`` and ``weight`` columns."""
        table = weights_df.toArrow()
        return cls(table["slot"].to_numpy(), table["weight"].to_numpy())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage."""
        return spark.createDataFrame(
            pa.table({"slot": self.slots, "weight": self.weights})
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Rows are sampled by id hash, so training is deterministic. Feature hashing is distributed,
    while the sequential weight updates run in a single task.

    Rows with a null id or label are dropped, and an id with both labels is treated as toxic. Null
    text is treated as empty. Rows are deduplicated by id. With no examples, every score is 0.5.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(toxic="max(toxic)"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .selectExpr("*", "xxhash64(doc_id) AS draw")
    )
    toxic_limit = config.max_rows // (1 + CLEAN_PER_TOXIC)
    sample = union_all(
        get_first_rows(valid_labels.filter(f"toxic = {label}"), "draw", limit)
        for label, limit in ((1, toxic_limit), (0, config.max_rows - toxic_limit))
    )
    features = apply_to_text(
        lambda texts: to_list_array(*_hash_features(texts)), "array<int>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("draw", "toxic")
        .agg(*named_columns(text="min(text)"))
        .select("draw", "toxic", features.alias("slots"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _fit(
            list(_iter_examples_within_budget(batches, config.max_features)), config
        )

    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    return ToxicityModel.from_frame(
        sorted_examples.mapInArrow(fit, "slot long, weight double")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

    Null or empty text is scored on the bias alone, and long text is not truncated. Every row is
    scored, including duplicates and rows with null ids. Empty input returns no rows, and other
    columns are ignored. No shuffle is required.
    """
    return docs.select("doc_id", _score(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns.

    A model with no weights is treated as untrained and drops no rows.
    """
    return (
        docs.filter(_score(docs.sparkSession, model) < threshold)
        if len(model.slots)
        else docs
    )


class Ftrl:
    """FTRL optimizer that tracks per-slot gradient sums ``z`` and squared gradient sums ``n``.

    The two are interleaved so that an update fetches each slot from memory only once.
    """

    def __init__(self, size: int, config: TrainingConfig) -> None:
        self._settings = config
        self._state = np.zeros(size, [("z", np.float32), ("n", np.float32)])

    def active(self) -> np.ndarray:
        """Return the slots with nonzero weights."""
        return self._active(self._state)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        """Compute the weights for ``slots`` using the closed-form proximal step."""
        config = self._settings
        state = self._state.take(slots)
        z = state["z"].astype(np.float64)
        inverse_rates = (config.beta + np.sqrt(state["n"])) / config.alpha + config.l2
        return (z.clip(-config.l1, config.l1) - z) / inverse_rates

    def update(
        self, slots: np.ndarray, values: np.ndarray, label: int, sample_weight: float
    ) -> None:
        """Train on one example. Its slots must be distinct; only a few have nonzero weights."""
        state = self._state.take(slots)
        active = self._active(state)
        weights = self.weights(slots[active])
        old_n = state["n"][active].astype(np.float64)
        gradients = (
            sample_weight * (_sigmoid(weights @ values[active]) - label) * values
        )
        new_n = state["n"] + gradients**2
        sigma = (np.sqrt(new_n[active]) - np.sqrt(old_n)) / self._settings.alpha
        gradients[active] -= sigma * weights
        state["z"], state["n"] = state["z"] + gradients, new_n
        self._state.put(slots, state)

    def _active(self, state: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.abs(state["z"]) > self._settings.l1)


def _iter_examples_within_budget(
    batches: Iterator[pa.RecordBatch], feature_budget: int
) -> Iterator[tuple[np.ndarray, int]]:
    for batch in batches:
        for slots, label in zip(batch["slots"], batch["toxic"].to_pylist()):
            if (feature_budget := feature_budget - len(slots)) >= 0:
                yield slots.values.to_numpy(), label


def _fit(
    examples: list[tuple[np.ndarray, int]], config: TrainingConfig
) -> pa.RecordBatch:
    n_toxic = sum(label for _, label in examples)
    # Downweight clean examples when toxic ones are rare, or the model would never predict toxic.
    clean_weight = (
        min(CLEAN_PER_TOXIC * n_toxic / max(len(examples) - n_toxic, 1), 1.0) or 1.0
    )
    optimizer = Ftrl(BIAS_SLOT + 1, config)
    rng = np.random.default_rng(0)
    runs = [
        _feature_value_runs(slots, np.array([0, len(slots)])) for slots, _ in examples
    ]
    for _ in range(config.passes):
        for i in rng.permutation(len(examples)):
            slots, label = examples[i]
            values = np.repeat(*runs[i])
            optimizer.update(slots, values, label, 1.0 if label else clean_weight)
    slots = optimizer.active()
    return pa.record_batch({"slot": slots, "weight": optimizer.weights(slots)})


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    order = np.argsort(model.slots)
    broadcast_model = spark.sparkContext.broadcast(
        (model.slots[order], model.weights[order])
    )

    def score_batch(texts: pa.StringArray) -> pa.Array:
        active_slots, weights = broadcast_model.value
        slots, offsets = _hash_features(texts)
        matches = np.flatnonzero(np.isin(slots, active_slots, kind="table"))
        values = np.repeat(*_feature_value_runs(slots, offsets))
        terms = weights[active_slots.searchsorted(slots[matches])] * values[matches]
        return pa.array(
            _sigmoid(np.bincount(owners(offsets)[matches], terms, len(texts)))
        )

    return apply_to_text(score_batch, "double")


def _hash_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash slots, including the bias, and the per-text offsets."""
    tokens, offsets = hash_tokens(texts)
    text_indices = owners(offsets)
    row_indices = np.arange(len(texts) + 1)
    keys = [row_indices[:-1] << 32 | BIAS_SLOT]
    for mask_index, mask in enumerate(NGRAM_MASKS):
        hashes, positions = masked_hashes(tokens, text_indices, mask)
        slots = mask_index << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64)
        keys.append(text_indices[positions] << 32 | slots)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[is_run_start(sorted_keys)]
    return distinct_keys.astype(np.int32), distinct_keys.searchsorted(row_indices << 32)


def _feature_value_runs(
    slots: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return run-length encoded feature values for each text's unigrams, word pairs and bias."""
    n_words = segment_sums(slots < 1 << HASH_BITS, offsets)
    scales = (TYPICAL_WORDS / np.maximum(n_words, FEWEST_WORDS)) ** LENGTH_DAMPING
    values = np.column_stack(
        (scales, PAIR_VALUE * scales, np.full(len(n_words), BIAS_VALUE))
    )
    run_lengths = np.column_stack(
        (n_words, np.diff(offsets) - n_words - 1, np.ones_like(n_words))
    )
    return values.ravel(), run_lengths.ravel()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 500)))
