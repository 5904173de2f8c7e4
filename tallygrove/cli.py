"""Command-line interface. Each job is a subcommand whose arguments and help come from its signature and docstring."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.errors import InputError
from tallygrove.plans import (
    folder_analysis,
    folder_load,
    folder_models,
    game_logs,
    graphs,
    learning,
    word_games,
)
from tallygrove.plans.table_models import analyse_table
from tallygrove.queries.catalog import discover_queries
from tallygrove.session import build_session
from tallygrove.sources.store import Store, publish
from tallygrove.streaming.file_scoring import stream_csv_files
from tallygrove.streaming.games import (
    stream_advice,
    stream_games,
    stream_scores,
    stream_values,
)
from tallygrove.streaming.q_learning import stream_q_values
from tallygrove.streaming.word_games import stream_clues, stream_word_sessions


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    store_path: str | None = None,
    rows: int = 20,
) -> Store | None:
    """Run a named query on a data directory and print its first rows, or save the full result to a store."""
    queries = discover_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name!r}. The queries are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return (
        publish(spark, store_path, **{name: result_df})
        if store_path
        else result_df.show(rows, truncate=False)
    )


def show(
    spark: SparkSession, store_path: str, table: str | None = None, rows: int = 20
) -> Store | None:
    """List a store's tables, or print the first rows of the given table."""
    store = Store(spark, store_path)
    return store.read(table).show(rows, truncate=False) if table else store


COMMANDS: tuple[Callable, ...] = (
    folder_analysis.analyse_folder,
    folder_load.load_folder,
    folder_models.train_folder_models,
    folder_models.score_folders,
    analyse_table,
    game_logs.ingest_clicks,
    game_logs.advise_boards,
    game_logs.import_value_files,
    game_logs.export_value_files,
    game_logs.append_history,
    game_logs.export_history_files,
    learning.learn_state_values,
    learning.pool_state_values,
    learning.learn_q_values,
    learning.rebuild_console_tables,
    learning.backfill_weeks,
    graphs.roll_up_graph,
    graphs.validate_graph,
    word_games.settle_sessions,
    word_games.prepare_puzzles,
    stream_csv_files,
    stream_games,
    stream_scores,
    stream_values,
    stream_q_values,
    stream_advice,
    stream_word_sessions,
    stream_clues,
    query,
    show,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    command = args["command"]
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    try:
        result = command(
            spark,
            **{
                p.name: _resolve_argument(p, args)
                for p in _get_command_parameters(command)
            },
        )
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        result = Store(spark, args["store_path"])
    if isinstance(result, Store):
        print(
            f"{result.root}, version {result.version}: {', '.join(sorted(result.tables))}"
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrove")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field_name, default in dataclasses.asdict(
                    parameter.default
                ).items():
                    _add_option(subparser, field_name, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    elif default == ():
        parser.add_argument(flag, nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _resolve_argument(parameter: inspect.Parameter, args: dict) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return args[parameter.name]
    return type(parameter.default)(
        **{name: args[name] for name in dataclasses.asdict(parameter.default)}
    )
