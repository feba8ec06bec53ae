"""Command-line interface: ``python -m baytally <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.jobs import corrections, medallion
from baytally.jobs.incremental import refresh_monthly_summary
from baytally.jobs.landing import store_lookups, with_load_time
from baytally.jobs.reporting import MONTHLY_SUMMARY
from baytally.plans.catalogue import Query, named_queries
from baytally.session import get_session
from baytally.sources.deliveries import (
    complaint,
    list_deliveries,
    read_deliveries,
    require_valid_deliveries,
    validate_deliveries,
)
from baytally.sources.feeds import CURRENT, LEGACY, Generation, Layout
from baytally.sources.inputs import Inputs, read_tariff_bands
from baytally.sources.layers import (
    Layer,
    LayerNames,
    open_warehouse,
    default_layer_names,
)
from baytally.sources.stored_payments import UNIFIED_TABLE
from baytally.sources.tables import Table
from baytally.streaming import live
from baytally.streaming.runner import TriggerConfig, await_termination

# Shared argument definitions. Each entry in _COMMANDS lists the ones it accepts.
_OPTIONS = {
    "--source": {"required": True, "help": "the folder that files are delivered to"},
    "--warehouse": {"required": True, "help": "the folder of the stored layers"},
    "--data": {
        "required": True,
        "help": "a warehouse, one of its layers, or a folder of Parquet extracts",
    },
    "--tariffs": {"help": "the tariff bands, as Parquet or as a .csv file"},
    "--legacy": {"action": "store_true", "help": "the files have the older layouts"},
    "--layers": {
        "nargs": 3,
        "metavar": ("RAW", "CLEANSED", "REPORTS"),
        "help": "other names for the three layers",
    },
    "--layer": {
        "default": "live",
        "help": "the layer of the tables that are kept current (default: %(default)s)",
    },
    "--vat-rate": {
        "type": Decimal,
        "default": STANDARD_VAT_RATE,
        "help": "as a fraction (default: %(default)s)",
    },
    "--feed": {
        "action": "append",
        "default": [],
        "metavar": "MODULE:NAME",
        "help": "a further provider's Feed",
    },
    "--lookup": {
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "a Parquet table to store too",
    },
    "--withdraw": {
        "action": "append",
        "default": [],
        "metavar": "FEED/FILE",
        "help": "a delivery to take out",
    },
    "--id": {
        "required": True,
        "help": "names the correction; repeating it under the same id changes nothing",
    },
    "--run-id": {"help": "give the same id again to finish a run that stopped"},
    "--through": {
        "choices": [stage.name.lower() for stage in medallion.Stage],
        "default": "reporting",
    },
    "--publish": {
        "action": "store_true",
        "help": "also register the tables in Spark's catalog",
    },
    "--every": {
        "help": "keep running, with this interval between batches, such as '5 minutes'"
    },
    "--max-files": {"type": int, "help": "the most files of one feed in a batch"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--output": {"help": "a new folder for the whole result"},
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to show when there is no --output",
    },
    "job": {"choices": list(live.JOBS)},
    "name": {"help": "one of the names that the command 'list' shows"},
    "table": {"help": "the table's folder"},
}


def _resolve_generation(options: Namespace) -> Generation:
    return reduce(
        Generation.with_feed,
        map(resolve_name, options.feed),
        LEGACY if options.legacy else CURRENT,
    )


def _resolve_layer_names(options: Namespace) -> LayerNames:
    return LayerNames(
        *(options.layers or default_layer_names(_resolve_generation(options)))
    )


def _run(options: Namespace) -> int:
    """Ingest and cleanse the delivered CSV files, then build the reports."""
    if not options.legacy and not options.tariffs:
        raise SystemExit("the current layouts need --tariffs")
    spark = get_session()
    tariff_bands = (
        read_tariff_bands(spark, options.tariffs) if options.tariffs else None
    )
    counts = medallion.run(
        spark,
        options.source,
        options.warehouse,
        tariff_bands=tariff_bands,
        generation=_resolve_generation(options),
        layer_names=_resolve_layer_names(options),
        vat_rate=options.vat_rate,
        run_id=options.run_id,
        through=medallion.Stage[options.through.upper()],
        publish=options.publish,
    )
    lookups = {
        name: spark.read.parquet(path)
        for name, path in (lookup.split("=", 1) for lookup in options.lookup)
    }
    store_lookups(
        Layer(
            spark, options.warehouse, _resolve_layer_names(options).raw, options.publish
        ),
        lookups,
    )
    counts.show(truncate=False)
    return 0


def _correct(options: Namespace) -> int:
    """Apply redeliveries, withdrawals and site map corrections to an existing warehouse."""
    spark = get_session()
    generation = _resolve_generation(options)
    warehouse = open_warehouse(
        spark, options.warehouse, _resolve_layer_names(options), options.publish
    )
    # Withdraw each redelivered file first, so that an empty file still replaces its previous version.
    withdrawn = {
        feed.name: [
            path.rpartition("/")[2]
            for path in list_deliveries(spark, options.source, feed)
        ]
        for feed in generation.feeds
    }
    for feed_name, _, file_name in (spec.partition("/") for spec in options.withdraw):
        if feed_name not in withdrawn:
            raise SystemExit(f"--withdraw starts with one of {', '.join(withdrawn)}")
        withdrawn[feed_name].append(file_name)

    def read_redeliveries(layout: Layout) -> DataFrame | None:
        if not list_deliveries(spark, options.source, layout):
            return None
        require_valid_deliveries(spark, options.source, layout)
        return with_load_time(read_deliveries(spark, options.source, layout), layout)

    site_map = read_redeliveries(generation.site_map)
    changes = {
        feed: corrections.Redelivery(read_redeliveries(feed), withdrawn[feed.name])
        for feed in generation.feeds
    }
    if site_map is not None:
        corrections.correct_site_map(warehouse, site_map, generation)
    pending = {
        feed: change
        for feed, change in changes.items()
        if change.rows is not None or change.withdrawn
    }
    corrections.correct_deliveries(warehouse, pending, options.id, generation)
    return 0


def _validate(options: Namespace) -> int:
    """List the delivered CSV files that fail validation; exit with status 1 if there are any."""
    results = validate_deliveries(
        get_session(), options.source, _resolve_generation(options).feeds
    )
    rejected = (
        results.filter("NOT accepted").orderBy("provider", "source_file").collect()
    )
    for row in rejected:
        print(row.provider, complaint(row))
    return 1 if rejected else 0


def _stream(options: Namespace) -> int:
    """Run a streaming job over the files that have arrived since it last ran."""
    spark = get_session()
    layer = Layer(spark, options.warehouse, options.layer, options.publish)
    config = live.StreamingJobConfig(
        options.source,
        layer,
        Inputs(spark, options.data, _resolve_generation(options)),
        options.vat_rate,
    )
    await_termination(
        live.start_job(
            options.job, config, TriggerConfig(options.every, options.max_files)
        )
    )
    return 0


def _refresh(options: Namespace) -> int:
    """Refresh the monthly summary for the months changed by the cleansing stream."""
    layer = Layer(get_session(), options.warehouse, options.layer, options.publish)
    layer.create()
    months = refresh_monthly_summary(
        layer.table(UNIFIED_TABLE), layer.table(MONTHLY_SUMMARY)
    )
    print(f"refreshed: {', '.join(sorted(months)) or 'nothing'}")
    return 0


def _get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data path."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }


def _parse_like_default(default: object, text: str) -> object:
    """Parse text as the type of ``default``, or as a Decimal if it is None. Tuple values are comma-separated."""
    if default is None:
        return Decimal(text)
    if isinstance(default, tuple):
        return tuple(_parse_like_default(default[0], part) for part in text.split(","))
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _query(options: Namespace) -> int:
    """Run a named query and show or store its result."""
    query = named_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {options.name}; the command 'list' shows them all"
        )
    defaults = _get_query_parameters(query)
    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    if not overrides.keys() <= defaults.keys():
        raise SystemExit(
            f"{options.name} takes {', '.join(defaults) or 'no parameters'}"
        )
    arguments = {
        name: _parse_like_default(defaults[name], text)
        for name, text in overrides.items()
    }
    result = query(get_session(), options.data, **arguments)
    if options.output:
        result.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        result.show(options.rows, truncate=False)
    return 0


def _list_queries(options: Namespace) -> int:
    """List the named queries and their parameters."""

    def format_entry(name: str, query: Query) -> str:
        parameters = "".join(
            f" [{parameter}]" for parameter in _get_query_parameters(query)
        )
        return f"{name:34}{inspect.getdoc(query).splitlines()[0]}{parameters}"

    print(
        "\n".join(format_entry(name, query) for name, query in named_queries().items())
    )
    return 0


def _show_history(options: Namespace) -> int:
    """Show the latest writes to a stored table."""
    Table(get_session(), options.table).history().orderBy(
        "version", ascending=False
    ).show(truncate=False)
    return 0


_COMMANDS: dict[str, tuple[Callable[[Namespace], int], str]] = {
    "run": (
        _run,
        "--source --warehouse --tariffs --lookup --legacy --feed --layers --vat-rate --run-id --through --publish",
    ),
    "correct": (
        _correct,
        "--source --warehouse --id --withdraw --legacy --feed --layers --publish",
    ),
    "validate": (_validate, "--source --legacy --feed"),
    "stream": (
        _stream,
        "job --source --warehouse --data --feed --layer --vat-rate --every --max-files --publish",
    ),
    "refresh": (_refresh, "--warehouse --layer --publish"),
    "query": (_query, "name --data --set --output --format --rows"),
    "list": (_list_queries, ""),
    "history": (_show_history, "table"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit status."""
    parser = ArgumentParser(prog="baytally")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, legacy=False)
        for option in option_names.split():
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.action(options)
