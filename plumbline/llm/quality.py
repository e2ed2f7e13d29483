"""Quality filtering as a short-circuit cascade.

Rules are profiled on a sample and ordered by rejections per second. On the full corpus, each rule
then runs only on the texts that passed all earlier rules. The sample only determines the rule
order, which never affects which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import apply_to_text, to_list_array, to_struct_array
from plumbline.llm.quality_rules import RULES, Rule
from plumbline.llm.text_measures import MEASURES, measure

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Step:
    """A rule with its cost and its rejection rate on the sampled texts that reach it."""

    name: str
    rule: Rule
    seconds_per_text: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Step]:
    """Order the rules by profiling them on about ``sample_rows`` texts sampled across ``docs``.

    Rules are chosen greedily by rejections per unit cost on the remaining texts, so a rule made
    redundant by a cheaper one moves to the end. Ties are broken by lower cost, then by input
    order.
    """
    rule_names = list(rules)
    rule_fns = list(rules.values())

    def profile_rules(texts: pa.StringArray) -> pa.StructArray:
        metrics = measure(texts)
        rejects = np.zeros((len(texts), len(rule_fns)), bool)
        seconds = np.zeros(len(rule_fns))
        for i, rule_fn in enumerate(rule_fns):
            start = time.thread_time()
            rejects[:, i] = rule_fn(metrics)
            seconds[i] = (time.thread_time() - start) / len(texts)
        offsets = np.arange(len(texts) + 1) * len(rule_fns)
        return to_struct_array(
            base_failed=_fails_base_check(metrics),
            rejects=to_list_array(rejects.ravel(), offsets),
            seconds=to_list_array(np.tile(seconds, len(texts)), offsets),
        )

    sample_df = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    cost_exprs = ", ".join(f"sum(trial.seconds[{i}])" for i in range(len(rule_fns)))
    outcomes = (
        sample_df.select(
            apply_to_text(
                profile_rules,
                "base_failed boolean, rejects array<boolean>, seconds array<double>",
            ).alias("trial")
        )
        .groupBy("trial.base_failed", "trial.rejects")
        .agg(*named_columns(texts="count(*)", seconds=f"array({cost_exprs})"))
        .collect()
    )
    num_sampled = max(sum(outcome.texts for outcome in outcomes), 1)
    remaining = [outcome for outcome in outcomes if not outcome.base_failed]

    def build_step(index: int) -> Step:
        cost = sum(outcome.seconds[index] for outcome in outcomes) / num_sampled
        num_rejected = sum(
            outcome.texts for outcome in remaining if outcome.rejects[index]
        )
        num_remaining = max(sum(outcome.texts for outcome in remaining), 1)
        return Step(
            rule_names[index], rule_fns[index], cost, num_rejected / num_remaining
        )

    cascade = []
    pending_indices = list(range(len(rule_fns)))
    while pending_indices:
        best_index = max(pending_indices, key=lambda i: _step_priority(build_step(i)))
        cascade.append(build_step(best_index))
        pending_indices.remove(best_index)
        remaining = [
            outcome for outcome in remaining if not outcome.rejects[best_index]
        ]
    return cascade


def evaluate_quality(docs: DataFrame, cascade: Sequence[Step]) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    A text with under 20 words or over 30% repeated words fails the base check and skips all rules.
    ``rejected_by`` names the first rule to reject a text, so it depends on the cascade order.

    A null or empty text has no words and fails the base check. Long texts are not truncated.
    Each row is evaluated independently, including duplicates and rows with a null ID. Empty input
    returns no rows, and other columns are ignored.
    """
    return docs.select("doc_id", _verdict_column(cascade).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[Step]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    return docs.filter(_verdict_column(cascade)["kept"])


def _verdict_column(cascade: Sequence[Step]) -> Column:
    def evaluate_batch(texts: pa.StringArray) -> pa.StructArray:
        metrics = measure(texts)
        base_failed = _fails_base_check(metrics)
        keep_mask = ~base_failed
        rejected_by = np.full(len(texts), None, object)
        for step in cascade:
            remaining_indices = np.flatnonzero(keep_mask)
            if not len(remaining_indices):
                break
            rejected_indices = remaining_indices[
                step.rule(metrics.take(remaining_indices))
            ]
            keep_mask[rejected_indices], rejected_by[rejected_indices] = (
                False,
                step.name,
            )
        return to_struct_array(
            **{name: metrics[name] for name in MEASURES},
            base_failed=base_failed,
            kept=keep_mask,
            rejected_by=pa.array(rejected_by, pa.string()),
        )

    metrics_ddl = "".join(f"{name} long, " for name in MEASURES)
    return apply_to_text(
        evaluate_batch,
        f"{metrics_ddl}base_failed boolean, kept boolean, rejected_by string",
    )


def _fails_base_check(metrics: pa.RecordBatch) -> np.ndarray:
    num_words = metrics["n_words"].to_numpy()
    num_repeated = metrics["n_repeat_words"].to_numpy()
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )


def _step_priority(step: Step) -> tuple[float, float]:
    return (
        step.rejection_rate / max(step.seconds_per_text, 1e-12),
        -step.seconds_per_text,
    )
