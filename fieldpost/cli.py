"""Command-line interface: ``python -m fieldpost <job> [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from fieldpost.functions.dates import DATE_FORMATS
from fieldpost.jobs import JOBS
from fieldpost.plans.reports.custom import AUDIENCES
from fieldpost.plans.reports.pilot import ALLOWLIST_COLUMNS
from fieldpost.schema import REPORTS
from fieldpost.session import build_session
from fieldpost.settings import Run
from fieldpost.storage import scratch_scope, publish_table

_DISPLAY_WIDTH = 40

_OPTIONS = {
    "tables": {"help": "folder of input tables, each named <table>.parquet"},
    "extracts": {"help": "folder of delivered extracts"},
    "directories": {"help": "folder of directory workbooks"},
    "export": {"help": "a CSV file with all request lines"},
    "outbox": {"help": "an existing outbox; its workbooks lie beside it"},
    "master": {"help": "the table of request lines, if not the one in --tables"},
    "feed": {"help": "the table of status updates, if not the one in --tables"},
    "reports": {
        "help": f"the reports concerned, such as {' '.join(REPORTS)}",
        "nargs": "+",
    },
    "list_name": {"help": "the allow-list to use", "choices": ALLOWLIST_COLUMNS},
    "page": {"help": "path of the HTML template"},
    "audience": {"help": "who gets the report", "choices": AUDIENCES},
    "per_division": {"help": "requests to draw from each division", "type": int},
    "seed": {"help": "another seed gives another sample", "type": int},
    "export_age_days": {
        "help": "days from the export of the master table to the run date",
        "type": int,
    },
    "scored_months": {
        "help": "calendar months to score; all earlier ones train the model",
        "type": int,
    },
    "first_week": {
        "help": "a day in the first week to forecast",
        "type": date.fromisoformat,
    },
    "weeks": {"help": "weeks to forecast", "type": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``<out>/results/<job>`` and show the first rows."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    run = Run(
        args.as_of,
        args.out,
        tuple(args.date_formats),
        args.sheet_rows,
        args.message_rows,
        args.every,
    )
    job = JOBS[args.job]
    available_args = {**vars(args), "spark": spark, "run": run}
    with scratch_scope(spark):
        result_df = job(
            **{name: available_args[name] for name in inspect.signature(job).parameters}
        )
        published_df = publish_table(result_df, f"{run.out}/results/{args.job}")
    published_df.show(args.show, truncate=_DISPLAY_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out", required=True, help="folder that receives all tables and files"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date; today by default",
    )
    common.add_argument(
        "--date-formats",
        nargs="+",
        default=DATE_FORMATS,
        help="accepted spellings of a date",
    )
    common.add_argument(
        "--sheet-rows", type=int, default=Run.sheet_rows, help="lines per workbook"
    )
    common.add_argument(
        "--message-rows", type=int, help="send longer tables in parts of this many rows"
    )
    common.add_argument(
        "--every",
        help="keep a stream running, with a batch this often, such as '1 minute'",
    )
    common.add_argument("--show", type=int, default=20, help="result rows to print")

    parser = argparse.ArgumentParser(
        prog="fieldpost", description="Status reports on product-sample requests."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "run"):
                required = parameter.default is parameter.empty
                kwargs = (
                    {"required": True} if required else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **kwargs,
                    **_OPTIONS[parameter.name],
                )
    return parser
