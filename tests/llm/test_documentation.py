"""Tests that the examples in the package's README run."""

import re
from importlib.resources import files


def test_readme_examples_run(spark, small_tables, tmp_path, capsys):
    readme = (files("plumbline.llm") / "README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, "data_dir": small_tables, "output": tmp_path})
    assert "n_tokens" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/token-ids").count() > 0
