"""Tests that the README stays in sync with the library."""

import re
from pathlib import Path

from crossledger.jobs import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_documents_every_job():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_readme_examples_run(spark, worked, output, capsys):
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, {"spark": spark, "data_dir": worked, "output_dir": output})
    stdout = capsys.readouterr().out
    assert "13.75" in stdout and "interpolated" in stdout
