"""Command-line interface with one subcommand per job. Arguments are validated before Spark starts."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from pollbook import plans, schemas
from pollbook.chat_models import HttpChatModel
from pollbook.functions.clock import to_utc
from pollbook.jobs import (
    daily_repositories,
    exchange,
    idle,
    landing,
    repositories,
    summaries,
    usage,
)
from pollbook.jobs.workspace import Workspace
from pollbook.operators.enrichment import MAX_DETAIL_AGE
from pollbook.operators.idle import IDLE_THRESHOLD
from pollbook.operators.summaries import PromptStyle
from pollbook.session import build_session, intermediate_tables
from pollbook.sinks.commits import check_label, overwrite_table
from pollbook.streaming.health import HealthStream
from pollbook.streaming.idle import IdleTargetStream
from pollbook.streaming.repositories import (
    DetailDocumentStream,
    EntityStatsStream,
    RankingStream,
    RepositoryStream,
)
from pollbook.streaming.usage import DeltaStream, LedgerStream, LibraryStream

_CommandOptions = dict[str, dict[str, Any]]

STREAMS = {
    stream.name: stream
    for stream in (
        RankingStream,
        RepositoryStream,
        EntityStatsStream,
        DetailDocumentStream,
        LibraryStream,
        DeltaStream,
        LedgerStream,
        IdleTargetStream,
        HealthStream,
    )
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions under ``pollbook.plans``, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def moment(text: str) -> datetime:
    """Parse a timezone-aware ISO-8601 timestamp and convert it to UTC."""
    return to_utc(datetime.fromisoformat(text))


def days(text: str) -> timedelta:
    """Parse a duration given in days."""
    return timedelta(days=float(text))


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def _summarize(
    space: Workspace,
    model_url: str,
    model: str,
    key_variable: str | None,
    **pacing: int,
) -> None:
    summaries.summarize(
        space, HttpChatModel(model_url, key_variable), PromptStyle(model), **pacing
    )


def _scheduled_run(
    space: Workspace,
    model_url: str | None,
    model: str | None,
    key_variable: str | None,
    stop_after_loading: bool,
    **settings: Any,
) -> None:
    batch_options = {name: settings.pop(name) for name in ("concurrency", "wave_rows")}
    if bool(model_url) != bool(model):
        raise ValueError("--model-url and --model go together.")
    if model and not stop_after_loading:
        client = HttpChatModel(model_url, key_variable)
        repositories.load_enrich_and_summarize(
            space, model=client, style=PromptStyle(model), **settings, **batch_options
        )
    else:
        repositories.load_and_enrich(
            space, stop_after_loading=stop_after_loading, **settings
        )


def _export(
    space: Workspace, source: str, url: str, table: str, connections: int
) -> None:
    exchange.export_table(
        exchange.storable_rows(space, source), url, table, connections
    )


def _import(space: Workspace, derive: list[list[str]], **source: Any) -> None:
    exchange.import_table(space, derive=dict(derive), **source)


def _stream(space: Workspace, name: str, **pacing: Any) -> None:
    STREAMS[name](space).start(**pacing).awaitTermination()


def _report(query: Callable[..., DataFrame], space: Workspace, **settings: Any) -> None:
    overwrite_table(
        query(space.spark, space.inputs, **settings),
        space.path(f"reports/{query.__name__}"),
    )


def _build_query_options(query: Callable[..., DataFrame]) -> _CommandOptions:
    """Build a CLI option for each query parameter whose default is a number, string, date or datetime."""
    converters = {
        int: int,
        float: float,
        str: str,
        date: date.fromisoformat,
        datetime: moment,
    }
    return {
        f"--{name.replace('_', '-')}": {
            "type": converters[type(parameter.default)],
            "default": datetime.now(UTC) if name == "as_of" else parameter.default,
            "help": "default: %(default)s",
        }
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in converters
    }


def _add_commands(
    subparsers: Any,
    commands: dict[str, tuple[str, Callable[..., Any], _CommandOptions]],
) -> None:
    for name, (summary, job, options) in commands.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder in which jobs keep their tables"
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)


def _build_parser() -> argparse.ArgumentParser:
    as_of = {
        "--as-of": {
            "type": moment,
            "default": datetime.now(UTC),
            "help": "the time taken as now",
        }
    }
    since = {
        "--since": {
            "type": date.fromisoformat,
            "help": "leave captures polled before this day unread",
        }
    }
    run_id = {
        "--run-id": {
            "type": check_label,
            "required": True,
            "help": "a retry repeats the same id",
        }
    }
    max_age = {
        "--max-age": {
            "type": days,
            "default": MAX_DETAIL_AGE,
            "help": "days until details are stale",
        }
    }
    idle_after = {
        "--idle-after": {
            "type": days,
            "default": IDLE_THRESHOLD,
            "help": "days until a machine is idle",
        }
    }
    load_only = {
        "--stop-after-loading": {
            "action": "store_true",
            "help": "leave the refresh to a restart",
        }
    }
    cutoff = {
        "--cutoff": {
            "type": moment,
            "required": True,
            "help": "rows before this time are folded",
        }
    }
    model_options = {
        "--model-url": {
            "required": True,
            "help": "the base address of a chat completion service",
        },
        "--model": {"required": True, "help": "the model to ask for"},
        "--key-variable": {
            "help": "the environment variable that holds the key on the executors"
        },
        "--concurrency": {
            "type": int,
            "default": 8,
            "help": "the most calls at one time",
        },
        "--wave-rows": {
            "type": int,
            "help": "answers stored at a time; by default this follows the model's pace",
        },
    }
    optional_model = {
        flag: settings | {"required": False} for flag, settings in model_options.items()
    }
    base_url = {
        "--base-url": {
            "required": True,
            "help": "the address before each name in the work list",
        }
    }
    jdbc_options = {
        "--url": {"required": True, "help": "a JDBC address"},
        "--table": {"required": True, "help": "the table in the database"},
        "--connections": {
            "type": int,
            "default": 8,
            "help": "the most connections at one time",
        },
    }
    export_options = {
        "--source": {
            "required": True,
            "choices": exchange.EXPORTABLE,
            "help": "the table to export",
        }
    }
    import_options = {
        "--into": {
            "required": True,
            "choices": list(schemas.INPUT_SCHEMAS),
            "help": "the input table to create",
        },
        "--split-by": {
            "required": True,
            "help": "an integer column by which to read in parallel",
        },
        "--derive": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("COLUMN", "EXPRESSION"),
        },
    }
    stream_options = {
        "name": {"choices": list(STREAMS)},
        "--every": {"type": seconds, "help": "seconds between batches"},
        "--max-files": {"type": int, "help": "the most new files in one batch"},
    }
    refresh_options = since | as_of | run_id | max_age
    commands = {
        "unpack-landing": (
            "turn landed JSON lines into capture tables",
            landing.unpack_landing,
            {},
        ),
        "load-rankings": (
            "load ranking pages",
            repositories.load_rankings,
            since | run_id,
        ),
        "enrich": ("refresh stale repositories", repositories.enrich, refresh_options),
        "load-and-enrich": (
            "do both as one resumable run",
            _scheduled_run,
            refresh_options | load_only | optional_model,
        ),
        "update-repositories": (
            "load and refresh from the newly landed responses only",
            daily_repositories.update_repositories,
            as_of | max_age | base_url,
        ),
        "summarize": (
            "have a language model write the missing summaries",
            _summarize,
            model_options,
        ),
        "refresh-snapshot": (
            "store each owner's newest library",
            usage.refresh_snapshot,
            since,
        ),
        "book-usage": (
            "append the new play time to the ledger",
            usage.book_usage,
            since | as_of | run_id,
        ),
        "book-new-usage": (
            "book the newly landed libraries only",
            usage.book_new_usage,
            as_of,
        ),
        "catch-up": ("make one ledger run per missed day", usage.catch_up, since),
        "compact-ledger": ("fold old ledger rows", usage.compact, cutoff),
        "restate-ledger": ("remove double bookings", usage.restate, {}),
        "plan-idle-actions": (
            "plan wake-ups and shutdowns",
            idle.plan_actions,
            since | as_of | idle_after,
        ),
        "export-table": (
            "load a table into a relational database",
            _export,
            jdbc_options | export_options,
        ),
        "import-table": (
            "copy a table out of a relational database",
            _import,
            jdbc_options | import_options,
        ),
        "stream": (
            "run a stream until it has caught up, or for good with --every",
            _stream,
            stream_options,
        ),
    }
    query_commands = {
        name: (
            query.__doc__.splitlines()[0],
            partial(_report, query),
            _build_query_options(query),
        )
        for name, query in discover_queries().items()
    }

    parser = argparse.ArgumentParser(
        prog="pollbook", description="Run one job over a folder of landed data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_commands(subparsers, commands)
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its result"
    )
    _add_commands(
        query_parser.add_subparsers(required=True, metavar="NAME"), query_commands
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and release its intermediate tables."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    space = Workspace(
        build_session(),
        options.pop("inputs"),
        options.pop("output"),
        options.pop("since", None),
    )
    with intermediate_tables(space.spark):
        job(space, **options)
