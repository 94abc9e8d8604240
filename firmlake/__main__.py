"""Run a plan from the command line: ``python -m firmlake top_prospects --tables /data/tables``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmlake import plans
from firmlake.session import build_session
from firmlake.streaming.feed import Feed

# Plan parameters exposed as CLI options; the rest can only be set from Python.
OPTIONS = {
    "lake": {
        "help": "root of the lake to write to (default: a new folder inside spark.checkpoint.dir)"
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": f"business day, as YYYY-MM-DD (default: {plans.AS_OF})",
    },
    "since": {"type": date.fromisoformat, "help": "first day of the range"},
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days to run (default: all with a fetch)",
    },
    "run_id": {"help": "name of the run in the audit trail"},
    "feed": {
        "type": Feed,
        "help": "landing folder to stream (default: replay the stored table)",
    },
    "terms": {"nargs": "+", "help": "names or parts of names to look for"},
    "strict": {"action": "store_true", "help": "fail instead of quarantining a batch"},
    "allow_latin": {"action": "store_true", "help": "let text without Japanese pass"},
    "release_batches": {
        "action": "store_true",
        "help": "also publish the sound records of batches that failed",
    },
    "shift_jis": {
        "choices": ["shift_jis", "cp932"],
        "help": "codec for pages that declare Shift JIS",
    },
    "after_version": {
        "type": int,
        "help": "the version of gold that the consumer already has",
    },
    "effort": {
        "type": float,
        "help": "how widely to search, from 0 to 1; more finds more of the true neighbours",
    },
    "switches": {
        "help": "Parquet table of company_id and switched, the known outcomes to learn from"
    },
}


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.startswith("_") or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                plans_by_name[name] = function
    return plans_by_name


def build_parser(
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, deriving its options from the plan's signature."""
    parser = argparse.ArgumentParser(
        prog="firmlake", description="Run a plan on a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in (available or discover_plans()).items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--tables", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        for parameter in inspect.signature(plan).parameters:
            if parameter in OPTIONS:
                flag = "--" + parameter.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[parameter]
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the plan named on the command line, looking it up in ``available`` (default: ``firmlake.plans``)."""
    args = vars(build_parser(available).parse_args(argv))
    plan = args.pop("plan")
    output_path = args.pop("output")
    result_df = plan(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
