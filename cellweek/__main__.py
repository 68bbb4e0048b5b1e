"""Command-line entry point: ``python -m cellweek JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from cellweek.errors import CellweekError
from cellweek.jobs import discover_jobs
from cellweek.session import DATE_FORMATS_KEY, build_session
from cellweek.sources.workspace import Workspace


def _parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as JSON or a Python constant and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, {"True": True, "False": False, "None": None}.get(value, value)


def _build_parser(catalogue: Mapping[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in catalogue.items()
    )
    parser = argparse.ArgumentParser(
        prog="cellweek",
        description="Run one job over a folder of input tables and show the start of its result.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=catalogue, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--out", metavar="DIR", help="the folder in which to keep the outputs"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--memory", default="4g", help="the heap to use with --cores (default: 4g)"
    )
    parser.add_argument(
        "--date-format",
        action="append",
        metavar="PATTERN",
        help="a further layout of dates, such as yyyy-MM-dd",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, catalogue: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. ``catalogue`` defaults to the hotspot jobs."""
    catalogue = catalogue or discover_jobs()
    parser = _build_parser(catalogue)
    args = parser.parse_args(argv)
    job, options = catalogue[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    unknown_params = [name for name in options if name not in job_params]
    if unknown_params:
        parser.error(
            f"{args.job} takes the parameters {job_params}, not {unknown_params}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("cellweek").setLevel(logging.INFO)
    spark = build_session(
        args.cores, {"spark.driver.memory": args.memory} if args.cores else None
    )
    if args.date_format:
        spark.conf.set(DATE_FORMATS_KEY, "|".join(args.date_format))
    job_writes_output = "out_dir" in job_params
    if job_writes_output:
        options.setdefault("out_dir", args.out)
    try:
        result_df = job(spark, args.data_dir, **options)
    except CellweekError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.out and not job_writes_output:
        result_df = (
            Workspace(spark, args.out).table(f"results/{args.job}").replace(result_df)
        )
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
