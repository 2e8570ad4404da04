"""CLI for ``python -m panelcast.llm``: run a corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelcast.jobs import get_job_parameters, get_job_description
from panelcast.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.secret_findings,
        queries.toxicity_scores,
        queries.source_mix,
        queries.sentence_piece_round_trip,
        queries.token_file_round_trip,
        queries.page_articles,
        queries.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m panelcast.llm",
        epilog="\n".join(
            f"{name}: {get_job_description(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--result", required=True, help="new folder for the job's rows as Parquet"
    )
    parser.add_argument(
        "--output", help="folder for the ledger, token files or archive"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    dir_kwargs = dict.fromkeys(
        {"output_dir", "ledger_dir"} & set(get_job_parameters(job)), args.output
    )
    if args.output and not dir_kwargs:
        parser.error(f"{args.job} takes no --output")
    spark = SparkSession.builder.appName("panelcast").getOrCreate()
    job(spark, args.input, **dir_kwargs).write.parquet(args.result)


if __name__ == "__main__":
    main()
