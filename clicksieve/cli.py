"""The command line: load files, train, score, watch a folder, or run a ready-made query."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from clicksieve.jobs.count_store import list_stale_count_dirs
from clicksieve.jobs.loading import Upload, load_upload
from clicksieve.jobs.scoring import PREDICTIONS_TABLE, score_files
from clicksieve.jobs.submissions import MODE_LAYOUTS, SubmissionProcessor
from clicksieve.jobs.training import train_from_files
from clicksieve.jobs.type_detection import load_with_detected_types
from clicksieve.operators.blocking import block_list
from clicksieve.plans.catalog import find_queries
from clicksieve.schema import LAYOUTS
from clicksieve.session import build_session
from clicksieve.sources.csv_files import export_csv, read_lines
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.accumulating import BlockListStream, CumulativeScoringStream
from clicksieve.streaming.counting import AddressHourStream, ClickCountStream
from clicksieve.streaming.csv_inbox import (
    DailyQualityStream,
    ScoringFileStream,
    TrainingFileStream,
)

DEFAULT_SHOW_ROWS = 100

_LAYOUTS_BY_NAME = {layout.name: layout for layout in LAYOUTS}
_STREAMS_WITHOUT_MODEL = {
    "load": TrainingFileStream,
    "counts": ClickCountStream,
    "address-hours": AddressHourStream,
}
_STREAMS_WITH_MODEL = {
    "score": ScoringFileStream,
    "quality": DailyQualityStream,
    "cumulative": CumulativeScoringStream,
    "block-list": BlockListStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clicksieve").setLevel(logging.INFO)
    arguments.command(arguments)


def train(arguments: Namespace) -> None:
    """Train the forest on labelled CSV files and replace the stored model."""
    warehouse = _build_warehouse(arguments)
    train_from_files(
        warehouse.spark, arguments.csv, arguments.model, warehouse, arguments.strict
    )


def score(arguments: Namespace) -> None:
    """Score unlabelled CSV files and replace the predictions table."""
    warehouse = _build_warehouse(arguments)
    options = {"strict": arguments.strict, "count_bits": arguments.count_bits}
    table = score_files(
        warehouse.spark,
        arguments.csv,
        arguments.model,
        arguments.table,
        warehouse,
        **options,
    )
    print(f"published {table.count()} predictions to {arguments.table}")


def submit(arguments: Namespace) -> None:
    """Load a file into a table, then retrain (Offline) or score (Online) on that whole table."""
    desk = SubmissionProcessor(_build_warehouse(arguments), arguments.initial_model)
    outcome = desk.submit(
        arguments.upload_id, arguments.mode, arguments.csv, arguments.table
    )
    print(json.dumps({"status": outcome.status, **outcome._asdict()}))


def load(arguments: Namespace) -> None:
    """Append a CSV file to a click table and export the grown table."""
    upload = Upload(
        arguments.upload_id,
        _LAYOUTS_BY_NAME[arguments.layout],
        arguments.table,
        arguments.csv,
    )
    print(json.dumps(load_upload(_build_warehouse(arguments), upload)._asdict()))


def detect(arguments: Namespace) -> None:
    """Load CSV files of unknown layout into one table each, detecting the column types."""
    warehouse = _build_warehouse(arguments)
    _show(
        load_with_detected_types(read_lines(warehouse.spark, arguments.csv), warehouse)
    )


def export(arguments: Namespace) -> None:
    """Export a table that a job wrote, such as the predictions, to a new folder of CSV files."""
    export_csv(
        _build_warehouse(arguments).table(arguments.table).read(), arguments.folder
    )


def block(arguments: Namespace) -> None:
    """List the addresses to block, judging by a predictions table."""
    predictions = _build_warehouse(arguments).table(arguments.table).read()
    _show(block_list(predictions, arguments.size).orderBy("rank_no"), arguments.size)


def unused(arguments: Namespace) -> None:
    """List the folders of superseded table versions and counts, which may be removed while no job is running."""
    warehouse = _build_warehouse(arguments)
    retired = (
        list_stale_count_dirs(warehouse.spark, location)
        for location in warehouse.model_locations()
    )
    for folder in chain(warehouse.unused_folders(), *retired):
        print(folder)


def watch(arguments: Namespace) -> None:
    """Process files as they arrive in a folder, going on from where the last run stopped."""
    warehouse = _build_warehouse(arguments)
    if arguments.stream in _STREAMS_WITH_MODEL:
        stream = _STREAMS_WITH_MODEL[arguments.stream](
            warehouse, arguments.model or warehouse.model_location
        )
    else:
        stream = _STREAMS_WITHOUT_MODEL[arguments.stream](warehouse)
    if arguments.once:
        stream.drain(arguments.inbox)
        _show(stream.result())
    else:
        stream.watch(arguments.inbox).awaitTermination()


def run(arguments: Namespace) -> None:
    """Run a ready-made query on a data folder and show its first rows."""
    query = find_queries()[arguments.query]
    _show(query(build_session(), arguments.data_dir, **dict(arguments.parameters)))


def queries(arguments: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in find_queries().items():
        parameters = list(inspect.signature(query).parameters.values())[2:]
        print(
            name,
            *(f"[{parameter.name}={parameter.default}]" for parameter in parameters),
        )
        print(f"    {query.__doc__}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clicksieve", description=__doc__)
    parser.add_argument(
        "--warehouse",
        help="folder of the stored tables; by default the session's warehouse folder",
    )
    parser.add_argument(
        "--database", help="catalog database in which to offer all tables as views"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], None], **positionals: dict
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, options in positionals.items():
            subparser.add_argument(name, **options)
        return subparser

    csv = {"help": "a CSV file or a folder of them"}
    model = {"help": "the model's folder"}
    upload_id = {
        "type": int,
        "help": "a number for this upload; repeating it never loads the file twice",
    }
    predictions = {"nargs": "?", "default": PREDICTIONS_TABLE}
    trainer = add(train, csv=csv, model=model)
    scorer = add(score, csv=csv, model=model, table=predictions)
    for job in (trainer, scorer):
        job.add_argument(
            "--strict", action="store_true", help="fail if any line is rejected"
        )
    scorer.add_argument(
        "--count-bits",
        type=int,
        help="wrap counts to this width, for a model trained on such counts",
    )
    submission = add(
        submit, upload_id=upload_id, mode={"choices": MODE_LAYOUTS}, csv=csv, table={}
    )
    submission.add_argument(
        "--initial-model",
        help="the model that scores until a submission has trained one",
    )
    add(
        load,
        upload_id=upload_id,
        layout={"choices": _LAYOUTS_BY_NAME},
        csv=csv,
        table={},
    )
    add(detect, csv=csv)
    add(export, table={}, folder={})
    add(block, table=predictions).add_argument(
        "--size", type=int, default=DEFAULT_SHOW_ROWS
    )
    add(unused)
    watcher = add(
        watch,
        stream={"choices": [*_STREAMS_WITHOUT_MODEL, *_STREAMS_WITH_MODEL]},
        inbox={},
    )
    watcher.add_argument(
        "--model", help="the model's folder; by default the one that submissions train"
    )
    watcher.add_argument(
        "--once",
        action="store_true",
        help="take the present files, show the result and stop",
    )
    query = {"choices": find_queries(), "metavar": "query"}
    add(
        run,
        query=query,
        data_dir={},
        parameters={"nargs": "*", "type": _parameter, "metavar": "name=value"},
    )
    add(queries)
    return parser


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.database)


def _show(rows: DataFrame, limit: int = DEFAULT_SHOW_ROWS) -> None:
    rows.show(limit, truncate=60)
