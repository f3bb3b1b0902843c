"""Smoke test for the examples in the package README."""

from importlib.resources import files

from tests.support import run_examples


def test_readme_examples_run(spark, sample_dir, tmp_path):
    run_examples(files("rollcall.llm") / "README.md", sample_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path / "sequences")).count() > 0
