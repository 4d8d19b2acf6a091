"""Run one corpus job on a data folder, and write its report as Parquet.

python -m tunemart.llm JOB DATA_DIR REPORT [--target FOLDER]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tunemart.llm import jobs
from tunemart.session import build_session

REPORTING_JOBS = (
    jobs.filter_urls,
    jobs.rate_quality,
    jobs.predict_languages,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.token_counts,
    jobs.pack_documents,
)
WRITING_JOBS = (jobs.archive_pages, jobs.store_token_ids, jobs.shard_documents)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tunemart.llm", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*REPORTING_JOBS, *WRITING_JOBS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("report", help="a new folder for the job's report")
        if job in WRITING_JOBS:
            subparser.add_argument(
                "--target",
                required=True,
                help="a new folder for the files that the job makes",
            )

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    report_path = args.pop("report")
    job(build_session(), **args).write.parquet(report_path)


if __name__ == "__main__":
    main()
