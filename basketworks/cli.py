"""Command-line interface with one subcommand per schedulable job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketworks.operators.itemsets import Thresholds
from basketworks.operators.tokenizers import (
    ENGLISH_TOKENIZER,
    WORD_TOKENIZER,
    PythonTokenizer,
    Tokenizer,
    make_tokenizer_loader,
    make_spacy_tokenizer,
)
from basketworks.plans.bronze import load_bronze, merge_into_bronze
from basketworks.plans.export import export_tables, layer_exports
from basketworks.plans.folder_sync import sync_bronze
from basketworks.plans.gold import build_gold, refresh_gold
from basketworks.plans.intake import ingest_notified_files, trace_intake
from basketworks.plans.layers import SILVER
from basketworks.plans.ledger import Tracking
from basketworks.plans.medallion import MedallionSettings, run_medallion
from basketworks.plans.silver import build_silver, refresh_silver
from basketworks.queries.directory import all_queries
from basketworks.schemas import DELIVERY_SCHEMA
from basketworks.session import get_or_create_session
from basketworks.sources.landing import read_landed_files
from basketworks.sources.retail_csv import read_csv_folder
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming.landing import (
    start_bronze,
    start_file_audit,
    start_overlooked_file_polling,
    start_silver,
    read_landing_stream,
)
from basketworks.streaming.order_lines import start_basket_sessions, start_fallback_rate
from basketworks.streaming.pair_rules import start_pair_rules
from basketworks.streaming.runtime import await_query

logger = logging.getLogger(__name__)

_TOKENIZERS = {
    "words": WORD_TOKENIZER,
    "english": ENGLISH_TOKENIZER,
    "spacy": make_spacy_tokenizer(),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Job failures propagate as exceptions."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketworks").setLevel(logging.INFO)
    return options.command(options) or 0


def _run(options: Namespace) -> int:
    """Build Bronze, Silver and Gold from a folder of CSV files, and export them."""
    warehouse = _create_warehouse(options)
    settings = MedallionSettings(
        _build_thresholds(options),
        options.tokenizer,
        not options.whole_items,
        _build_tracking_config(options),
    )
    order_lines_df = read_csv_folder(warehouse.spark, options.source)
    run_medallion(warehouse, order_lines_df, settings, options.run_key)
    return _export(options)


def _bronze(options: Namespace) -> None:
    """Overwrite Bronze with cleaned order lines from a folder of CSV files."""
    warehouse = _create_warehouse(options)
    load_bronze(warehouse, read_csv_folder(warehouse.spark, options.source))


def _silver(options: Namespace) -> None:
    """Overwrite Silver with the enriched Bronze table."""
    build_silver(
        _create_warehouse(options), options.tokenizer, _build_tracking_config(options)
    )


def _gold(options: Namespace) -> None:
    """Overwrite Gold with association rules mined from the Silver table."""
    split_words = not options.whole_items
    build_gold(
        _create_warehouse(options),
        _build_thresholds(options),
        _build_tracking_config(options),
        split_words,
    )


def _export(options: Namespace) -> int:
    """Export each layer as CSV with a header; the exit code is 1 if any export fails."""
    exports = layer_exports(options.single_file)
    results = export_tables(_create_warehouse(options), exports, options.export_root)
    return int(any(result.error for result in results))


def _merge(options: Namespace) -> None:
    """Merge a Parquet delivery of order lines into Bronze, and refresh Silver and Gold."""
    warehouse = _create_warehouse(options)
    merged_count = merge_into_bronze(
        warehouse, warehouse.spark.read.parquet(options.delivery)
    )
    logger.info("Merged %d lines into Bronze", merged_count)
    if warehouse.exists(SILVER):
        refresh_silver(warehouse, options.tokenizer)
    else:
        build_silver(warehouse, options.tokenizer, _build_tracking_config(options))
    changes_df = refresh_gold(
        warehouse, _build_thresholds(options), _build_tracking_config(options)
    )
    logger.info(
        "Rules by status: %s", dict(changes_df.groupBy("status").count().collect())
    )


def _intake(options: Namespace) -> None:
    """Validate the files referenced by notifications, and merge new ones into Bronze."""
    warehouse = _create_warehouse(options)
    files = read_landed_files(warehouse.spark, options.source, options.bucket)
    loaded_count = ingest_notified_files(
        warehouse, warehouse.spark.read.parquet(options.notices), files
    )
    outcome_counts = dict(trace_intake(warehouse).groupBy("outcome").count().collect())
    logger.info(
        "Loaded %d files. All notices so far, by outcome: %s",
        loaded_count,
        outcome_counts,
    )


def _sync(options: Namespace) -> None:
    """Sync Bronze with the files added, replaced or deleted in a folder."""
    warehouse = _create_warehouse(options)
    files = read_landed_files(warehouse.spark, options.source, options.bucket)
    logger.info("%d files had changed", sync_bronze(warehouse, files))


def _compact(options: Namespace) -> None:
    """Compact a table's merged changes into its base files, and print the superseded folders."""
    warehouse = _create_warehouse(options)
    if not warehouse.exists(options.table):
        raise SystemExit(f"There is no table {warehouse.table_name(options.table)}.")
    warehouse.compact(options.table)
    for folder in warehouse.superseded_folders(options.table):
        print(folder)


def _watch(options: Namespace) -> None:
    """Audit files in a landing folder, and stream their new order lines into Bronze and Silver."""
    warehouse = _create_warehouse(options)
    trigger_interval = options.every
    files = read_landing_stream(warehouse, options.source, options.bucket)
    if trigger_interval:
        start_overlooked_file_polling(warehouse, options.source, trigger_interval)
    _run_streaming_queries(
        options,
        lambda: start_file_audit(warehouse, files, trigger_interval),
        lambda: start_bronze(warehouse, files, trigger_interval),
        lambda: start_silver(warehouse, options.tokenizer, trigger_interval),
    )


def _monitor(options: Namespace) -> None:
    """Update the fallback rate, basket sessions and pair rules from a stream of order lines."""
    warehouse = _create_warehouse(options)
    trigger_interval = options.every
    order_lines_df = warehouse.spark.readStream.schema(DELIVERY_SCHEMA).parquet(
        options.delivery
    )
    _run_streaming_queries(
        options,
        lambda: start_fallback_rate(warehouse, order_lines_df, every=trigger_interval),
        lambda: start_pair_rules(
            warehouse, order_lines_df, _build_thresholds(options), trigger_interval
        ),
        lambda: start_basket_sessions(
            warehouse, order_lines_df, every=trigger_interval
        ),
    )


def _query(options: Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables, and show or write its result."""
    query = all_queries()[options.name]
    if options.warehouse:
        if "warehouse" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.name} stores nothing that could be kept in a warehouse."
            )
        query = partial(query, warehouse=_create_warehouse(options))
    result_df = query(_create_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_streaming_queries(
    options: Namespace, *start_fns: Callable[[], StreamingQuery]
) -> None:
    """Run queries concurrently until one stops, or sequentially if no trigger interval is set."""
    for start_fn in start_fns:
        query = start_fn()
        if not options.every:
            await_query(query)
    if options.every:
        _create_session(options).streams.awaitAnyTermination()


def _create_session(options: Namespace) -> SparkSession:
    return get_or_create_session(f"basketworks {options.command_name}")


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        _create_session(options), options.warehouse, options.namespace, options.format
    )


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(
        options.min_support, options.min_confidence, max_size=options.max_size
    )


def _build_tracking_config(options: Namespace) -> Tracking:
    return Tracking(options.experiment, options.dataset)


def _tokenizer(name: str) -> Tokenizer:
    if ":" in name:
        return PythonTokenizer(name, make_tokenizer_loader(name))
    if name not in _TOKENIZERS:
        raise ValueError(name)
    return _TOKENIZERS[name]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("basketworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command_name", required=True)
    for command, arg_specs in _COMMANDS.items():
        name = command.__name__.removeprefix("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for flag, kwargs in arg_specs.items():
            subparser.add_argument(flag, **kwargs)
    return parser


_TABLE_ARGS = {
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--namespace": dict(default=Warehouse.namespace),
    "--format": dict(default=Warehouse.file_format, choices=("parquet", "orc")),
}
_SOURCE_ARGS = {
    "--source": dict(required=True, help="folder in which the CSV files land")
}
_BUCKET_ARGS = {"--bucket": dict(help="the folder's bucket name, if not its own name")}
_DELIVERY_ARGS = {
    "--delivery": dict(required=True, help="Parquet: the retail columns and landed_at")
}
_NOTIFICATION_ARGS = {
    "--notices": dict(required=True, help="Parquet: notice_id, received_at, payload")
}
_TOKENIZER_ARGS = {
    "--tokenizer": dict(
        type=_tokenizer,
        default=WORD_TOKENIZER,
        help=f"{', '.join(_TOKENIZERS)}, or module:function that loads your own",
    )
}
_MINING_ARGS = {
    "--min-support": dict(type=float, default=Thresholds.min_support),
    "--min-confidence": dict(type=float, default=Thresholds.min_confidence),
    "--max-size": dict(type=int, help="most items in a rule; any by default"),
}
_ITEM_ARGS = {
    "--whole-items": dict(
        action="store_true", help="mine sub-categories, not their words"
    )
}
_TRACKING_ARGS = {
    "--experiment": dict(default=Tracking.experiment),
    "--dataset": dict(default=Tracking.dataset, help="tag of the run records"),
}
_EXPORT_ARGS = {
    "--export-root": dict(help="where exports go, if not beside the tables"),
    "--single-file": dict(
        action="store_true", help="one file for each layer, for small data only"
    ),
}
_RESUME_ARGS = {
    "--run-key": dict(help="give the same key again to resume a run that failed")
}
_INTERVAL_ARGS = {
    "--every": dict(help="such as '1 minute'; without it, catch up and stop")
}
_QUERY_ARGS = {
    "name": dict(choices=all_queries(), metavar="name"),
    "--data": dict(required=True, help="folder of the input tables"),
    "--output": dict(help="new folder for the result as Parquet"),
    "--warehouse": dict(help="where to keep the model or tables that the query stores"),
}

_COMMANDS = {
    _run: _SOURCE_ARGS
    | _TABLE_ARGS
    | _TOKENIZER_ARGS
    | _MINING_ARGS
    | _ITEM_ARGS
    | _TRACKING_ARGS
    | _EXPORT_ARGS
    | _RESUME_ARGS,
    _bronze: _SOURCE_ARGS | _TABLE_ARGS,
    _silver: _TABLE_ARGS | _TOKENIZER_ARGS | _TRACKING_ARGS,
    _gold: _TABLE_ARGS | _MINING_ARGS | _ITEM_ARGS | _TRACKING_ARGS,
    _export: _TABLE_ARGS | _EXPORT_ARGS,
    _merge: _DELIVERY_ARGS
    | _TABLE_ARGS
    | _TOKENIZER_ARGS
    | _MINING_ARGS
    | _TRACKING_ARGS,
    _intake: _SOURCE_ARGS | _BUCKET_ARGS | _NOTIFICATION_ARGS | _TABLE_ARGS,
    _sync: _SOURCE_ARGS | _BUCKET_ARGS | _TABLE_ARGS,
    _watch: _SOURCE_ARGS
    | _BUCKET_ARGS
    | _TABLE_ARGS
    | _TOKENIZER_ARGS
    | _INTERVAL_ARGS,
    _monitor: _DELIVERY_ARGS | _TABLE_ARGS | _MINING_ARGS | _INTERVAL_ARGS,
    _compact: _TABLE_ARGS | {"table": dict(help="such as bronze or silver")},
    _query: _TABLE_ARGS | _QUERY_ARGS,
    _list: {},
}
