"""Tests for the command-line interface of the corpus jobs."""

from __future__ import annotations

from panelcast.llm.__main__ import main


def test_rerun_reuses_ledger_results(spark, corpus_dir, documents, tmp_path):
    for run in ("first", "second"):
        output_args = [
            "--output",
            f"{tmp_path}/ledger",
            "--result",
            f"{tmp_path}/{run}",
        ]
        main(["secret_findings", "--input", corpus_dir, *output_args])

    assert spark.read.parquet(f"{tmp_path}/second").count() == len(documents)
    assert [path.name for path in (tmp_path / "ledger").iterdir()] == ["v000001"]
