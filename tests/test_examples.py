"""Smoke test for the README examples."""

from pathlib import Path

from rollcall.files.paths import SharedPath
from tests.support import (
    make_response_record,
    make_response_lines,
    run_examples,
    write_outbox,
)


def test_readme_examples_run(spark, sample_dir, tmp_path):
    write_outbox(
        SharedPath(spark, str(tmp_path / "outbox")),
        make_response_lines([make_response_record("1")]),
    )
    namespace = run_examples(
        Path(__file__).parents[1] / "README.md", sample_dir, tmp_path
    )
    assert namespace["findings"].filter("kind = 'refused'").count() > 0
    assert namespace["job"].quarantine.read().count() == 1
