"""Train a severity classifier on past incidents as a triage fallback when no LLM is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from plumbline.functions.sql import is_in, literal, named_columns, recode
from plumbline.operators.frames import with_columns
from plumbline.records import SEVERITIES
from plumbline.session import cut_lineage

HASHED_FEATURES = 4096
ITERATIONS = 15
REGULARIZATION = 0.001
DEFAULT_SEVERITY = "warning"

_KNOWN_RATE = "nanvl(failure_rate, NULL)"

# Failure rates are log10-scaled, centred on 1% and rounded to one decimal place.
_FEATURES = {
    "_check": "check_name",
    "_type": "check_type",
    "_column": "column_name",
    "_unrated": f"{_KNOWN_RATE} IS NULL",
    "_magnitude": f"round(log10(least(greatest(coalesce({_KNOWN_RATE}, 0.01), 1e-6), 1)) + 2, 1)",
}


@dataclass(frozen=True)
class SeverityModel:
    """Predicts a severity from a failure's check, type, column and rate."""

    regression: LogisticRegressionModel | None
    constant: str = DEFAULT_SEVERITY

    def predict(self, failures: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` without a shuffle. Null and unseen inputs are supported."""
        if self.regression is None:
            return with_columns(failures, predicted_severity=literal(self.constant))
        scored_df = self.regression.transform(
            _hash_features(with_columns(failures, **_FEATURES))
        )
        label_expr = f"{literal(SEVERITIES)}[int(prediction)] AS predicted_severity"
        return scored_df.selectExpr(*failures.columns, label_expr)


def train_severity_model(incidents: DataFrame) -> SeverityModel:
    """Fit a logistic regression to the incidents that have a known severity.

    Feature hashing keeps the model size fixed regardless of cardinality. Duplicate examples are
    aggregated into one weighted row, so training iterations never rescan the incidents.
    """
    label_expr = recode(
        "severity", {name: float(rank) for rank, name in enumerate(SEVERITIES)}
    )
    training_df = cut_lineage(
        incidents.filter(is_in("severity", SEVERITIES))
        .groupBy(*named_columns(**_FEATURES, label=label_expr))
        .agg(*named_columns(weight="double(count(*))"))
    )
    min_label, max_label = training_df.selectExpr(
        "int(min(label))", "int(max(label))"
    ).first()
    if min_label == max_label:
        return SeverityModel(
            None, DEFAULT_SEVERITY if min_label is None else SEVERITIES[min_label]
        )
    estimator = LogisticRegression(
        weightCol="weight",
        family="multinomial",
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        standardization=False,
    )
    return SeverityModel(estimator.fit(_hash_features(training_df)))


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df)
