"""Load expectation suites from JSON files or from a table of JSON documents."""

from __future__ import annotations

import logging
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from plumbline.operators.joins import SIZE_IN_BYTES
from plumbline.operators.suites import Suite, SuiteError

log = logging.getLogger(__name__)

MAX_SUITE_BYTES = 32 * 1024 * 1024


class StoredSuites(NamedTuple):
    """Successfully parsed suites, plus error messages keyed by name for those that failed."""

    suites: list[Suite]
    unreadable: dict[str, str]


def read_suite_file(path: str | Traversable) -> Suite:
    """Read a suite and name it after its file. Raises if the file is missing or unreadable."""
    file = Path(path) if isinstance(path, str) else path
    return Suite.from_json(
        file.name.removesuffix(".json"), file.read_text(encoding="utf-8")
    )


def read_stored_suites(suites_df: DataFrame) -> StoredSuites:
    """Parse suites from a DataFrame with ``suite_name`` and ``suite_json`` columns.

    Suites are hand-written configuration used to build the query, so they are collected to the
    driver. The whole table is rejected if it exceeds ``MAX_SUITE_BYTES``.
    """
    if suites_df.selectExpr(SIZE_IN_BYTES).first()[0] > MAX_SUITE_BYTES:
        raise SuiteError(
            "These suites are too large for one query; evaluate them in parts."
        )
    result = StoredSuites([], {})
    for name, suite_json in sorted(
        suites_df.select("suite_name", "suite_json").collect()
    ):
        try:
            result.suites.append(Suite.from_json(name, suite_json))
        except SuiteError as error:
            log.warning("%s", error)
            result.unreadable[name] = str(error)
    return result
