"""Check each built-in query against its DuckDB reference SQL, where one exists."""

import importlib
import inspect
import pkgutil

import pytest

from plumbline import queries
from tests.support import assert_matches_sql


def discover_sql_statements():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module_info.name.endswith("_sql"):
            continue
        sql_module = importlib.import_module(module_info.name)
        query_module = importlib.import_module(module_info.name.removesuffix("_sql"))
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            is_public_query = (
                query.__module__ == query_module.__name__ and not name.startswith("_")
            )
            if is_public_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_statements()))
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)
