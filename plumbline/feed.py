"""Definition of a monitored feed, with all the feed-specific settings the daily run needs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.operators.assertions import Assertion
from plumbline.operators.staging import StagingConfig
from plumbline.operators.suites import BUILT_IN_TYPES, ExpectationType, Suite


@dataclass(frozen=True)
class Feed:
    """Configuration for staging, aggregating and validating a feed.

    ``row_key`` uniquely identifies rows in the raw and staged data, and ``mart_key`` in the mart.
    Samples are ordered by these keys. ``build_mart`` receives all raw rows, including rejects.

    Two checks are optional. ``raw_suite`` runs on the raw data, before staging can mask problems.
    ``mart_signals`` takes the raw rows and the mart and returns failed check results that already
    include ``sample_bad_rows``.
    """

    row_key: str
    staging: StagingConfig
    staged_view: str
    staged_assertions: Sequence[Assertion]
    suite: Suite
    build_mart: Callable[[DataFrame], DataFrame]
    mart_table: str
    mart_key: str
    mart_assertions: Sequence[Assertion]
    expectation_types: Mapping[str, ExpectationType] = BUILT_IN_TYPES
    raw_suite: Suite | None = None
    mart_signals: Callable[[DataFrame, DataFrame], DataFrame] | None = None
