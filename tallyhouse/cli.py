"""List the available jobs, or run one on a directory of source tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta
from typing import Any

import yaml

from tallyhouse.plans.summary import summarize_plan
from tallyhouse.registry import AREAS, get_all_jobs, get_area_jobs
from tallyhouse.session import build_session, tune_shuffle_partitions
from tallyhouse.sources.delimited import SEPARATORS, write_delimited
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``tallyhouse`` command-line interface."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument("source", help="folder that holds the source tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="the job's keyword arguments",
    )
    run_parser.add_argument(
        "--warehouse",
        help="folder for the tables that the job stores; by default a new scratch folder",
    )
    run_parser.add_argument(
        "--schema", default="tallyhouse", help="catalog schema of that warehouse"
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", *SEPARATORS],
        default="parquet",
        help="format of --output",
    )
    run_parser.add_argument(
        "--explain", action="store_true", help="also summarise the plan of the result"
    )
    run_parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
    else:
        _run_job(run_parser, args)


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_typed_value(text: str, annotation: Any) -> Any:
    """Parse a value by its type annotation: strings unchanged, durations as seconds, and anything else as YAML."""
    if annotation in (str, str | None):
        return text
    return (
        timedelta(seconds=float(text))
        if annotation is timedelta
        else yaml.safe_load(text)
    )


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines += [
            area,
            *(
                f"  {name:32}{job.__doc__.splitlines()[0]}"
                for name, job in get_area_jobs(area).items()
            ),
        ]
    return "\n".join(lines)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    raw_options = dict(args.options)
    keyword_params = inspect.getfullargspec(job).kwonlyargs
    option_names = [name for name in keyword_params if name != "warehouse"]
    if unknown := sorted(raw_options.keys() - option_names):
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it has {', '.join(option_names) or 'none'}"
        )
    if missing := sorted(
        set(option_names) - raw_options.keys() - (job.__kwdefaults__ or {}).keys()
    ):
        parser.error(f"{args.job} needs a value for {', '.join(missing)}")
    options = {
        name: _parse_typed_value(text, job.__annotations__[name])
        for name, text in raw_options.items()
    }

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(args.master)
    tune_shuffle_partitions(spark, Folder(spark, args.source).size_bytes())
    if args.warehouse and "warehouse" in keyword_params:
        options["warehouse"] = Warehouse(spark, args.warehouse, args.schema)
    result = job(spark, args.source, **options)

    if args.explain:
        print(summarize_plan(result))
    if not args.output:
        result.show(truncate=False)
    elif args.format == "parquet":
        result.write.parquet(args.output)
    else:
        write_delimited(result, args.output, args.format)
