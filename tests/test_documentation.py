"""Tests that the README example runs and that QUERIES.md matches the functions it lists."""

import importlib
import re
from pathlib import Path

from tests.support import create_df

ROOT = Path(__file__).parent.parent


def test_readme_custom_checks_example_runs(spark, capsys):
    example = re.search(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )[1]
    orders_df = create_df(
        spark, "id int, state string, price double", [(1, "open", 5), (2, "paid", -1.5)]
    )
    exec(example, {"orders": orders_df})
    stdout = capsys.readouterr().out
    assert "not_refunded" in stdout and "is_round" in stdout and "error" not in stdout


def test_documented_query_summaries_match_docstrings():
    for section in (ROOT / "QUERIES.md").read_text().split("\n## `")[1:]:
        module = importlib.import_module(
            f"plumbline.queries.{section.partition('`')[0]}"
        )
        for name, summary in re.findall(
            r"^\| `(\w+)` \| (.*) \|$", section, re.MULTILINE
        ):
            assert getattr(module, name).__doc__.replace("``", "`").startswith(summary)
