"""Test that tasks that write files directly are idempotent when retried after a failure."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from panelcast.llm import capture_index, queries_sql, token_files, warc
from panelcast.llm.queries import token_file_round_trip, warc_round_trip
from panelcast.llm.tasks import map_partitions
from tests.llm.support import to_multiset, write_corpus
from tests.support import assert_matches_sql


def fail_first_attempts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make each task's first attempt fail just before it yields its first output row."""

    def flaky_map_partitions(df, func, schema):
        def run_attempt(batches):
            for row in func(batches):
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("connection lost")
                yield row

        return map_partitions(df, run_attempt, schema)

    for module in (capture_index, token_files, warc):
        monkeypatch.setattr(module, "map_partitions", flaky_map_partitions)


def test_token_file_write_is_idempotent_on_retry(spark, corpus_dir, monkeypatch):
    expected = to_multiset(token_file_round_trip(spark, corpus_dir))
    fail_first_attempts(monkeypatch)

    assert to_multiset(token_file_round_trip(spark, corpus_dir)) == expected


def test_partially_written_archive_files_are_ignored(spark, tmp_path, monkeypatch):
    pages = [(n, f"http://h{n % 3}.test/{n}", f"<p>{n % 40}") for n in range(100)]
    data_dir = write_corpus(tmp_path, pages=pages)
    fail_first_attempts(monkeypatch)

    records_df = warc_round_trip(spark, data_dir, f"{tmp_path}/archive")

    assert_matches_sql(records_df, queries_sql.WARC_RECORDS, data_dir)
    assert list(tmp_path.glob("archive/*/.part-*.warc.gz.*"))
