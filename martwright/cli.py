"""Revenue, churn and profitability analytics for online marketplaces, on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MartwrightError
from martwright.operators.churn.features import DEFAULT_CUTOFF, IDLE_DAYS
from martwright.operators.churn.model import PRESETS, ChurnModel
from martwright.operators.forecasting.selection import MODELS
from martwright.operators.forecasting.series import HOLDOUT, HORIZON
from martwright.operators.rfm import DEFAULT_SNAPSHOT
from martwright.plans import churn, intake, reach
from martwright.plans.dashboard import publish_dashboard
from martwright.plans.forecast import write_forecast, write_forecast_by
from martwright.plans.profitability import write_profitability_reports
from martwright.plans.refresh import RefreshPipeline
from martwright.plans.reporting import log_summary, log
from martwright.plans.warehouse import build_warehouse
from martwright.queries.catalog import discover_queries
from martwright.session import build_session, configure_shuffle_partitions
from martwright.sources import filesystem
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.exports import DEFAULT_PATTERN, FORMATS, Exports
from martwright.sources.folders import ResultFolder, TableFolder, conform_to_schema
from martwright.sources.schemas import HOLIDAYS
from martwright.sources.text_files import read_lines
from martwright.sources.warehouse import FACT_TABLE, Warehouse
from martwright.streaming.buyers import keep_churn_scores, keep_customer_value
from martwright.streaming.cohorts import keep_cohort_retention
from martwright.streaming.feeds import Feed
from martwright.streaming.orders import keep_order_fact, keep_order_status
from martwright.streaming.totals import keep_category_margin, keep_monthly_gmv

CommandHandler = Callable[[SparkSession, Namespace], None]

_PREVIEW_ROWS = 50
_STREAM_NAMES = (
    "order-fact",
    "order-status",
    "monthly-gmv",
    "category-margin",
    "customer-value",
    "cohort-retention",
)

_ARGUMENTS = {
    "--raw": {"required": True, "help": "folder of raw exports"},
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "format of the input files",
    },
    "--pattern": {
        "default": DEFAULT_PATTERN,
        "help": "name of a raw table (default: %(default)s)",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--output": {"required": True, "help": "folder of the job's results"},
    "--publication": {"required": True, "help": "folder for the dashboard's data"},
    "--snapshot": {
        "type": date.fromisoformat,
        "default": DEFAULT_SNAPSHOT,
        "help": "day that recency is counted to (default: %(default)s)",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": "day that parts features from the label (default: %(default)s)",
    },
    "--idle-days": {
        "type": int,
        "default": IDLE_DAYS,
        "help": "idle days that count as churn",
    },
    "--settings": {
        "choices": list(PRESETS),
        "default": "default",
        "help": "churn model settings",
    },
    "--saved-model": {"required": True, "help": "folder of a saved churn model"},
    "--model": {"choices": MODELS, "default": "linear", "help": "forecast model"},
    "--by": {
        "choices": ("customer_state", "seller_id"),
        "help": "one series for each of these",
    },
    "--horizon": {"type": int, "default": HORIZON, "help": "months to predict"},
    "--holdout": {
        "type": int,
        "default": HOLDOUT,
        "help": "months the changepoint fit leaves out",
    },
    "--holidays": {"help": "CSV or .parquet table of holiday_date and holiday_name"},
    "--files": {
        "required": True,
        "help": "folder of order files from other storefronts",
    },
    "--arrivals": {"required": True, "help": "folder in which new files appear"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "help": "most bytes of waiting files that one batch takes",
    },
    "--state-partitions": {
        "type": int,
        "help": "parts of the state, fixed by the first start",
    },
    "--data": {"required": True, "help": "folder of Parquet exports"},
    "--save": {
        "help": "new folder for all rows as CSV, instead of printing the first ones"
    },
    "statement": {"help": "Spark SQL text"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": _STREAM_NAMES, "help": "the table to keep current"},
}
_RAW_ARGS = ("--raw", "--format", "--pattern")
_FOLDER_ARGS = ("--warehouse", "--output")
_PIPELINE_ARGS = (
    *_RAW_ARGS,
    *_FOLDER_ARGS,
    "--snapshot",
    "--settings",
    "--model",
    "--holidays",
)
_STREAM_SOURCE_ARGS = (
    "--arrivals",
    "--interval",
    "--batch-bytes",
    "--state-partitions",
)
_STREAMING_ARGS = (*_RAW_ARGS, *_STREAM_SOURCE_ARGS, "--output", "--snapshot")
# The first of these options that a command defines is its primary input folder.
_INPUT_OPTIONS = ("raw", "data", "files", "warehouse")

_commands: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command; return 0 on success, or log the error and return 1."""
    parser = ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    input_path = next(vars(options)[name] for name in _INPUT_OPTIONS if name in options)
    configure_shuffle_partitions(spark, filesystem.size_in_bytes(spark, input_path))
    try:
        options.handler(spark, options)
    except MartwrightError as error:
        log.error("%s", error)
        return 1
    return 0


def _register_command(
    name: str, *arguments: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("refresh", *_PIPELINE_ARGS)
def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse, the forecast, the churn scores and the reports."""
    log_summary("stored", _build_pipeline(spark, options).run())


@_register_command("resume", *_PIPELINE_ARGS)
def _resume(spark: SparkSession, options: Namespace) -> None:
    """Rebuild only the outputs that a refresh or update left missing, incomplete or stale."""
    log.info(
        "stages run: %s", ", ".join(_build_pipeline(spark, options).resume()) or "none"
    )


@_register_command("warehouse", *_RAW_ARGS, "--warehouse", "--snapshot")
def _build_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse from the raw exports."""
    build_warehouse(
        _open_exports(spark, options),
        Warehouse(spark, options.warehouse),
        options.snapshot,
    )


@_register_command(
    "forecast", *_FOLDER_ARGS, "--by", "--horizon", "--model", "--holidays", "--holdout"
)
def _forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast monthly GMV, in total or for each state or seller."""
    forecast_args = (
        options.horizon,
        options.model,
        _read_holidays(spark, options),
        options.holdout,
    )
    if options.by:
        write_forecast_by(*_open_folders(spark, options), options.by, *forecast_args)
    else:
        write_forecast(*_open_folders(spark, options), *forecast_args)


@_register_command("profitability", *_FOLDER_ARGS)
def _report_profitability(spark: SparkSession, options: Namespace) -> None:
    """Write the category, seller, state and cohort reports."""
    write_profitability_reports(*_open_folders(spark, options))


@_register_command("churn", *_FOLDER_ARGS, "--settings", "--idle-days")
def _train_and_score_churn(spark: SparkSession, options: Namespace) -> None:
    """Train a churn model on the inactivity label and score every buyer."""
    settings = PRESETS[options.settings]
    churn.write_churn_scores(
        *_open_folders(spark, options), settings, options.idle_days
    )


@_register_command("train-forward", *_FOLDER_ARGS, "--cutoff")
def _train_forward(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model that predicts churn in the 180 days after a cutoff date."""
    warehouse, results = _open_folders(spark, options)
    churn.train_forward_model(warehouse.read(FACT_TABLE), results, options.cutoff)


@_register_command("cross-validate", "--warehouse", "--cutoff")
def _cross_validate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the forward model's stability with five-fold cross-validation."""
    fact_df = Warehouse(spark, options.warehouse).read(FACT_TABLE)
    churn.cross_validate_forward_model(fact_df, options.cutoff)


@_register_command(
    "rescore", *_FOLDER_ARGS, "--saved-model", "--snapshot", "--idle-days"
)
def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Score every buyer as of a snapshot date with a saved model."""
    warehouse, results = _open_folders(spark, options)
    fact_df = warehouse.read(FACT_TABLE)
    churn.rescore(
        fact_df, results, options.saved_model, options.snapshot, options.idle_days
    )


@_register_command("explain", *_FOLDER_ARGS, "--saved-model", "--snapshot")
def _explain(spark: SparkSession, options: Namespace) -> None:
    """Write the feature contributions to every buyer's score, using a saved model."""
    warehouse, results = _open_folders(spark, options)
    model = ChurnModel.load(spark, options.saved_model)
    churn.write_explanations(
        warehouse.read(FACT_TABLE), results, model, options.snapshot
    )


@_register_command("targets", *_FOLDER_ARGS, "--saved-model", "--snapshot")
def _rank_targets(spark: SparkSession, options: Namespace) -> None:
    """Rank active buyers by spend at risk, using a saved forward model."""
    warehouse, results = _open_folders(spark, options)
    model = ChurnModel.load(spark, options.saved_model)
    churn.write_retention_targets(
        warehouse.read(FACT_TABLE), results, model, options.snapshot
    )


@_register_command("dashboard", *_FOLDER_ARGS, "--publication")
def _publish_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard's cards, charts and tables from the stored results."""
    dashboard_folder = ResultFolder(spark, options.publication)
    log_summary(
        "card", publish_dashboard(*_open_folders(spark, options), dashboard_folder)
    )


@_register_command("validate", *_RAW_ARGS, "--output")
def _validate(spark: SparkSession, options: Namespace) -> None:
    """Check the raw exports for orphaned foreign keys, duplicate rows and invalid values."""
    output = TableFolder(spark, options.output)
    log_summary("rule", intake.validate_exports(_open_exports(spark, options), output))


@_register_command("reach", *_FOLDER_ARGS, "--save")
def _estimate_reach(spark: SparkSession, options: Namespace) -> None:
    """Store monthly buyer sketches, and estimate distinct buyers per state and period from them."""
    sketch_folder = TableFolder(spark, options.output)
    reach.write_buyer_sketches(
        Warehouse(spark, options.warehouse).read(FACT_TABLE), sketch_folder
    )
    _save_or_show(reach.read_customer_reach(sketch_folder), options)


@_register_command("ingest", "--files", "--output")
def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse order files with differing headers into typed orders and quarantine invalid lines."""
    lines = read_lines(spark, options.files)
    outcomes = intake.ingest_order_lines(lines, TableFolder(spark, options.output))
    log_summary("lines", outcomes.groupBy("reject_reason").count())


@_register_command("update", *_PIPELINE_ARGS)
def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge the raw order_updates table into the fact table and refresh the marts and results."""
    pipeline = _build_pipeline(spark, options)
    pipeline.apply_updates(pipeline.exports.read_checked("order_updates"))


@_register_command("stream", "table", *_STREAMING_ARGS)
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from a file stream, using the raw exports as lookup tables."""
    feed = _feed(spark, options)
    exports = _open_exports(spark, options)
    output = options.output
    match options.table:
        case "order-fact":
            keep_order_fact(feed, exports.order_details(), output)
        case "order-status":
            keep_order_status(feed, output)
        case "monthly-gmv":
            keep_monthly_gmv(
                feed, exports.read("market_orders"), exports.read("customers"), output
            )
        case "category-margin":
            keep_category_margin(feed, exports.read("products"), output)
        case "customer-value":
            customers = exports.read("customers")
            payments = exports.read("order_payments")
            keep_customer_value(feed, customers, payments, output, options.snapshot)
        case "cohort-retention":
            keep_cohort_retention(feed, exports.read("customers"), output)


@_register_command("stream-scores", *_STREAMING_ARGS, "--saved-model")
def _stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Rescore buyers with a saved model as their orders arrive."""
    lookups = map(
        _open_exports(spark, options).read,
        ("customers", "order_items", "order_payments"),
    )
    feed = _feed(spark, options)
    keep_churn_scores(
        feed, *lookups, options.saved_model, options.output, options.snapshot
    )


@_register_command("sql", "statement", "--warehouse", "--save")
def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the warehouse tables."""
    _save_or_show(Warehouse(spark, options.warehouse).sql(options.statement), options)


@_register_command("query", "name", "--data", "--save")
def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query directly on a folder of Parquet exports."""
    _save_or_show(discover_queries()[options.name](spark, options.data), options)


def _open_exports(spark: SparkSession, options: Namespace) -> Exports:
    return Exports(spark, options.raw, options.format, options.pattern)


def _read_holidays(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if not options.holidays:
        return None
    if options.holidays.rstrip("/").endswith(".parquet"):
        return conform_to_schema(
            spark.read.parquet(options.holidays), HOLIDAYS, options.holidays
        )
    return read_csv(spark, options.holidays, HOLIDAYS)


def _open_folders(
    spark: SparkSession, options: Namespace
) -> tuple[Warehouse, ResultFolder]:
    return Warehouse(spark, options.warehouse), ResultFolder(spark, options.output)


def _feed(spark: SparkSession, options: Namespace) -> Feed:
    stream_args = options.batch_bytes, options.interval, options.state_partitions
    return Feed(spark, options.arrivals, options.format, *stream_args)


def _build_pipeline(spark: SparkSession, options: Namespace) -> RefreshPipeline:
    model_args = (
        PRESETS[options.settings],
        options.model,
        _read_holidays(spark, options),
    )
    return RefreshPipeline(
        _open_exports(spark, options),
        *_open_folders(spark, options),
        options.snapshot,
        *model_args,
    )


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        write_csv(df, options.save)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)
