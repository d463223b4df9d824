"""The command line: ``python -m brickyield <job> --inputs <folder> [--output-dir <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from brickyield.jobs import Job, catalogue
from brickyield.session import build_session
from brickyield.sources.outputs import OutputFolder


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        "brickyield", description="Apartment market analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or catalogue()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--inputs", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output-dir", help="folder in which to publish the job's tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument("--local-cores", type=int, help="run on this machine")
        for param in inspect.signature(job).parameters.values():
            flag = f"--{param.name.replace('_', '-')}"
            if param.kind is param.KEYWORD_ONLY and param.default is param.empty:
                subparser.add_argument(flag, required=True)
            elif param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    flag,
                    type=str if isinstance(param.default, str) else json.loads,
                    default=param.default,
                    help=f"default: {json.dumps(param.default)}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job. If it does not publish its own outputs, publish its DataFrame as ``result``."""
    jobs = jobs or catalogue()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("brickyield").setLevel(logging.INFO)

    name = options.pop("job")
    inputs = options.pop("inputs")
    output_dir = options.pop("output_dir")
    job = jobs[name]
    rows_to_show = options.pop("show")
    spark = build_session(f"brickyield {name}", options.pop("local_cores"))
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, inputs, output_dir, **options)
    else:
        result = job(spark, inputs, **options)
        if output_dir is not None:
            with OutputFolder(spark, output_dir).publish() as version:
                result = version.write("result", result)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)


if __name__ == "__main__":
    main()
