"""Evaluate all checks on a table in a single scan, isolating errors in individual checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from plumbline.operators.assertions import Assertion, RowAssertion, evaluate_assertions
from plumbline.operators.counting import Counter, SharedScan, count_rows
from plumbline.operators.expectations import evaluate_suites
from plumbline.operators.frames import create_constant_df
from plumbline.operators.suites import BUILT_IN_TYPES, ExpectationType, Suite
from plumbline.session import SPARK_ERRORS, get_error_message

_Evaluation = Callable[[Sequence, Counter, Mapping[int, str]], DataFrame]


class TableChecker:
    """Runs a table's suite and assertions together and returns one materialized row per check.

    If the shared scan raises but the table is readable, each check is rerun in isolation. Checks
    that raise get the outcome ``error`` with the message in ``note``; the rest are evaluated normally.
    """

    def __init__(self, rows: DataFrame, assertions: Sequence[Assertion] = ()):
        self._rows, self._assertions = rows, assertions
        row_predicates = [
            assertion.offending
            for assertion in assertions
            if isinstance(assertion, RowAssertion)
        ]
        self._scan = SharedScan(row_predicates)

    def expectation_results(
        self, suite: Suite, types: Mapping[str, ExpectationType] = BUILT_IN_TYPES
    ) -> DataFrame:
        """Evaluate the suite. Call this first, as its scan also computes the assertion counts."""

        def evaluate(
            expectations: Sequence, counter: Counter, errors: Mapping[int, str]
        ) -> DataFrame:
            selected_suite = replace(suite, expectations=tuple(expectations))
            return evaluate_suites(
                self._rows, selected_suite, types=types, count=counter, broken=errors
            )

        return self._settle(
            evaluate, {entry.number: entry for entry in suite.expectations}
        )

    def assertion_results(self) -> DataFrame:
        """Evaluate the assertions and return their results."""

        def evaluate(
            assertions: Sequence, counter: Counter, errors: Mapping[int, str]
        ) -> DataFrame:
            return evaluate_assertions(self._rows, assertions, counter, errors)

        return self._settle(evaluate, dict(enumerate(self._assertions, start=1)))

    def _settle(self, evaluate: _Evaluation, checks: Mapping[int, object]) -> DataFrame:
        try:
            return _materialize_results(evaluate(list(checks.values()), self._scan, {}))
        except SPARK_ERRORS:
            self._rows.write.format("noop").mode("append").save()
        errors = {}
        for check_no, check in checks.items():
            try:
                evaluate([check], count_rows, {}).collect()
            except SPARK_ERRORS as error:
                errors[check_no] = get_error_message(error)
        return _materialize_results(evaluate(list(checks.values()), count_rows, errors))


def _materialize_results(results: DataFrame) -> DataFrame:
    return create_constant_df(
        results.sparkSession, results.collect(), dict(results.dtypes)
    )
