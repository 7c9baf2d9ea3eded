"""Run a built-in corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from moodmill.llm import jobs
from moodmill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_contamination,
        jobs.near_duplicates,
        jobs.toxicity_scores,
        jobs.languages,
        jobs.license_notices,
        jobs.sentence_token_counts,
        jobs.repeated_passages,
        jobs.packed_pieces,
        jobs.embedding_neighbours,
        jobs.secret_findings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m moodmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of tables"
    )
    parser.add_argument(
        "--out", required=True, metavar="PATH", help="a folder to create"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(options.master), options.data).write.parquet(
        options.out
    )


if __name__ == "__main__":
    main()
