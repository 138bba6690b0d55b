"""The command line: `python -m touchline <job> --data-dir ... --output-dir ...`.

A job's options are the parameters of its function, and its help is the function's docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import by_season
from touchline.plans.admin import catalog, creates, deletes, patches, replay, snapshot
from touchline.plans.fans import accounts, audience, feed, follows, relink
from touchline.plans.forecasts import (
    finish_odds,
    reports,
    scorelines,
    scoring,
    training,
)
from touchline.plans.game import checks, cooldown, leaderboard, matchday, picks, seasons
from touchline.plans.ingest import (
    identities,
    leagues,
    match_pages,
    merges,
    pages,
    reload,
    season,
    table_pages,
    top_up,
)
from touchline.plans.league import (
    directory,
    lookups,
    match_log,
    matches,
    scorers,
    standings,
)
from touchline.plans.quality import consistency, constraints, repair
from touchline.plans.training import extracts, features
from touchline.session import build_session
from touchline.sources.warehouse import Warehouse
from touchline.streaming import fans, football, game, ladder, read_state, reminders
from touchline.streaming import feed as live_feed

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(
        pages,
        table_pages,
        match_pages,
        identities,
        leagues,
        merges,
        season,
        top_up,
        reload,
        by_season,
    ),
    *(standings, scorers, matches, directory, match_log, lookups),
    *(creates, patches, deletes, catalog, snapshot, replay),
    *(accounts, follows, feed, relink, audience),
    *(checks, cooldown, picks, seasons, leaderboard, matchday),
    *(extracts, features, training, scoring, reports, scorelines, finish_odds),
    *(constraints, consistency, repair),
    *(football, fans, live_feed, read_state, game, ladder, reminders),
)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in an input or output directory with their current file paths."""
    warehouse = Warehouse(spark, data_dir)
    table_paths = [(name, path) for name in warehouse for path in warehouse.paths(name)]
    return spark.createDataFrame(table_paths, "table_name string, path string")


def show_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return the current rows of a table in an input or output directory."""
    return Warehouse(spark, data_dir)[table]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in `modules` whose first parameter is `spark`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:1] == ["spark"]
    }


def jobs() -> dict[str, Job]:
    """Return the football jobs keyed by name."""
    return {
        **discover_jobs(*JOB_MODULES),
        "list_tables": list_tables,
        "show_table": show_table,
    }


def _iter_parameters(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each parameter except `spark`. `int | None` is treated as `int`."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name != "spark":
            yield name, (typing.get_args(hints[name]) or [hints[name]])[
                0
            ], parameter.default


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, param_type, default in _iter_parameters(target):
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=param_type,
                default=default,
                help=None if default is None else f"default: {default}",
            )


def _build_kwargs(target: Callable, options: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, name)
        )
        for name, param_type, _ in _iter_parameters(target)
    }


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered`, which defaults to the football jobs."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Data jobs on PySpark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise (default: 20)",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected by `argv`, which defaults to the process's command-line arguments."""
    options = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result_df = options.job(build_session(), **_build_kwargs(options.job, options))
    if options.save:
        result_df.write.parquet(options.save)
    elif options.show:
        result_df.show(options.show, truncate=False)
