"""Command-line interface, run with `python -m tallyhouse <command>` or `spark-submit`."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.credit.applications import (
    APPLICANT_NULL_MARKERS,
    REPAYMENT_PROBLEM,
    normalize_applications,
    read_applicant_csv,
)
from tallyhouse.credit.scoring import good_share, score_batch
from tallyhouse.credit.uploads import read_upload_files
from tallyhouse.learning.estimators import TUNED_DEPTH, TUNED_TREES, tuned_boosting
from tallyhouse.learning.model import Model, Problem, load_model
from tallyhouse.learning.selection import MAX_CONCURRENT_FITS
from tallyhouse.marketplace.orders import order_detail
from tallyhouse.marketplace.search import SEARCH_KEYS, search_orders
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.marketplace.updates import status_history, update_order_store
from tallyhouse.passengers.preparation import load_passenger_csv
from tallyhouse.plans import credit_training, marketplace_load
from tallyhouse.plans.credit_scoring import (
    export_predictions,
    run_batch_scoring,
    score_applicant_csv,
)
from tallyhouse.plans.level_tables import write_level_tables
from tallyhouse.plans.marketplace_quarantine import quarantine
from tallyhouse.plans.marketplace_reports import REPORTS, ReportParams, run_reports
from tallyhouse.plans.passenger_exploration import explore_passengers
from tallyhouse.session import build_session
from tallyhouse.sources.clustered import MAX_KEY_ROWS
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.csv_import import import_csv
from tallyhouse.sources.csv_ledger import import_new_files
from tallyhouse.sources.csv_records import ENCODINGS, SEPARATORS
from tallyhouse.sources.filesystem import list_names
from tallyhouse.sources.tables import (
    read_parquet_stream,
    read_table,
    create_literal_table,
)
from tallyhouse.sources.versions import publish, read_published
from tallyhouse.streaming.monthly_sales import start_monthly_sales
from tallyhouse.streaming.review_scores import read_review_scores, start_review_scores
from tallyhouse.streaming.running import await_all
from tallyhouse.streaming.status_board import read_status_board, start_status_board
from tallyhouse.streaming.totals import read_totals
from tallyhouse.streaming.upload_scoring import read_predictions, start_upload_scoring

type Arguments = argparse.Namespace
type Command = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print all result rows as tab-separated values."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(result.columns)
    writer.writerows(result.toLocalIterator(prefetchPartitions=True))


def _import_marketplace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import the seven marketplace CSV exports as typed tables."""
    return marketplace_load.import_marketplace(
        spark,
        args.csv_dir,
        args.target_dir,
        args.database,
        dict(args.file),
        args.set_aside,
    )


def _import_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import CSV files into one typed table, quarantining malformed records and files."""
    fields = StructType.fromDDL(args.columns)
    schema = {field.name: field.dataType.simpleString() for field in fields}
    read_options = SEPARATORS[args.separator], args.salvage, args.encoding
    import_fn = import_new_files if args.only_new else import_csv
    return import_fn(
        spark, args.csv_dir, schema, args.output_dir, *read_options
    ).files.orderBy("file")


def _write_bucketed_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write copies of the marketplace tables bucketed by their join keys."""
    marketplace = Marketplace.from_folder(spark, args.data_dir)
    return marketplace_load.write_bucketed_tables(
        marketplace,
        args.target_dir,
        args.database,
        args.buckets,
        max_key_rows=args.max_key_rows,
    )


def _convert_payments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert payment amounts to numbers and write valid and invalid payments separately."""
    payments = read_table(spark, args.data_dir, "shop_payments")
    return (
        marketplace_load.convert_payments(payments, args.target_dir)
        .groupBy("outcome")
        .count()
    )


def _merge_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a Parquet table of order updates into the stored orders."""
    snapshot = read_table(spark, args.data_dir, "shop_orders")
    merged_orders = update_order_store(
        snapshot, spark.read.parquet(args.updates), args.store_dir
    )
    return merged_orders.groupBy("order_status").count()


def _update_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge order updates into a directory of marketplace tables and its bucketed copy."""
    updates = spark.read.parquet(args.updates)
    marketplace = marketplace_load.update_stored_orders(
        updates, args.data_dir, args.database
    )
    return marketplace.orders.groupBy("order_status").count()


def _build_status_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the intervals that each order spent in each status."""
    snapshot = read_table(spark, args.data_dir, "shop_orders")
    history = status_history(snapshot, spark.read.parquet(args.updates))
    return (
        publish(history, args.output_dir).groupBy("order_status").avg("days_in_status")
    )


def _quarantine_invalid_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write cleaned marketplace tables, quarantining duplicates and foreign key violations."""
    return quarantine(Marketplace.from_folder(spark, args.data_dir), args.output_dir)


def _run_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the standard marketplace reports that are missing or stale."""
    marketplace = Marketplace.from_folder(spark, args.data_dir, args.layouts)
    params = ReportParams(args.order_id, args.loyal_orders, args.high_value)
    return run_reports(
        spark, marketplace, args.output_dir, args.only, args.refresh, params
    )


def _show_order(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show or save all line items of an order."""
    line_items = order_detail(
        Marketplace.from_folder(spark, args.data_dir, args.layouts), args.order_id
    )
    return (
        publish(line_items, args.output).groupBy("order_id").count()
        if args.output
        else line_items
    )


def _search_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search orders by order id, customer or product, and show or save the matches."""
    marketplace = Marketplace.from_folder(spark, args.data_dir, args.layouts)
    matches = search_orders(marketplace, args.key_column, args.value)
    return (
        publish(matches, args.output).groupBy("order_status").count()
        if args.output
        else matches
    )


def _write_categorical_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write indicator columns and wide crosstabs for selected columns of a CSV or Parquet table."""
    path = args.table
    df = read_csv(spark, path) if _is_csv(spark, path) else spark.read.parquet(path)
    write_level_tables(df, args.factors, args.by, args.output_dir)
    return read_published(spark, f"{args.output_dir}/levels").orderBy("factor", "level")


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all exploratory reports for a CSV or Parquet passenger list."""
    path = args.passengers
    raw_df = (
        load_passenger_csv(spark, path)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )
    return explore_passengers(raw_df, args.output_dir)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the credit model on historical applications and save it."""
    result = credit_training.train_credit_model(
        _read_credit(spark, args.applications),
        args.model_dir,
        tuned_boosting(args.trees, args.depth),
        _build_problem_spec(args),
    )
    return create_literal_table(spark, [(result.test_auc,)], "test_auc double")


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate boosting hyperparameters and save the best model."""
    applications = _read_credit(spark, args.applications)
    return credit_training.tune_credit_model(
        applications,
        args.model_dir,
        args.trees,
        args.depths,
        _build_problem_spec(args),
        args.fits_at_once,
    )


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare three credit models on held-out applications."""
    return credit_training.compare_credit_models(_read_credit(spark, args.applications))


def _score_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a directory of uploaded CSV files, or a .parquet table of uploads."""
    path = args.uploads
    is_parquet = path.rstrip("/").endswith(".parquet")
    uploads = spark.read.parquet(path) if is_parquet else read_upload_files(spark, path)
    model = _load_scoring_model(spark, args)
    passthrough_cols = ["file_name"]
    return good_share(
        run_batch_scoring(
            uploads, model, args.output_dir, passthrough_cols, args.any_spelling
        )
    )


def _score_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score one CSV or Parquet table of applicants, of any size."""
    model = _load_scoring_model(spark, args)
    path = args.applicants
    output_dir = args.output_dir
    if _is_csv(spark, path):
        scored = score_applicant_csv(
            spark, path, model, output_dir, args.keep, args.markers
        )
    else:
        applicants = _read_credit(spark, path)
        scored = export_predictions(
            score_batch(applicants, model, args.keep), output_dir
        )
    return good_share(scored)


def _stream_status_board(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain order counts per status from a stream of order updates."""
    updates = read_parquet_stream(spark, args.inbox, "shop_order_updates")
    orders = read_table(spark, args.data_dir, "shop_orders")
    start_status_board(
        updates, orders, args.output_dir, args.interval
    ).awaitTermination()
    return read_status_board(spark, args.output_dir)


def _stream_monthly_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain monthly sales totals from a stream of payments."""
    payments = read_parquet_stream(spark, args.inbox, "shop_payments")
    orders = read_table(spark, args.data_dir, "shop_orders")
    start_monthly_sales(
        payments, orders, args.output_dir, args.interval
    ).awaitTermination()
    return read_totals(spark, args.output_dir)


def _stream_review_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain monthly scores per category from a stream of reviews."""
    reviews = read_parquet_stream(spark, args.inbox, "shop_reviews")
    marketplace = Marketplace.from_folder(spark, args.data_dir)
    start_review_scores(
        reviews, marketplace, args.output_dir, args.interval
    ).awaitTermination()
    return read_review_scores(spark, args.output_dir)


def _stream_scoring(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score uploads as they arrive."""
    uploads = read_parquet_stream(spark, args.inbox, "credit_uploads")
    model = load_model(spark, args.model_dir)
    output_dir = args.output_dir
    await_all(
        start_upload_scoring(
            uploads, model, output_dir, args.interval, args.any_spelling
        )
    )
    return good_share(read_predictions(spark, output_dir))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    import_parser = add_command(
        "import-marketplace", _import_marketplace, "csv_dir", "target_dir"
    )
    import_parser.add_argument(
        "--file", nargs=2, action="append", default=[], metavar=("TABLE", "NAME")
    )
    import_parser.add_argument(
        "--set-aside", action="store_true", help="go on despite damaged records"
    )
    csv_parser = add_command("import-csv", _import_csv, "csv_dir", "output_dir")
    csv_parser.add_argument(
        "--columns", required=True, help='such as "id bigint, comment string"'
    )
    csv_parser.add_argument("--separator", choices=SEPARATORS, default="comma")
    csv_parser.add_argument(
        "--salvage", action="store_true", help="load up to a broken quote"
    )
    csv_parser.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
    csv_parser.add_argument(
        "--only-new", action="store_true", help="add new and changed files only"
    )
    layouts_parser = add_command(
        "store-layouts", _write_bucketed_tables, "data_dir", "target_dir"
    )
    layouts_parser.add_argument(
        "--buckets", type=int, help="default: from the number of order lines"
    )
    layouts_parser.add_argument(
        "--max-key-rows", type=int, default=MAX_KEY_ROWS, help="more overflow"
    )
    update_parser = add_command("update-orders", _update_orders, "data_dir", "updates")
    for subparser in (import_parser, layouts_parser, update_parser):
        subparser.add_argument("--database", default=marketplace_load.DATABASE)
    add_command("convert-payments", _convert_payments, "data_dir", "target_dir")
    add_command("merge-orders", _merge_orders, "data_dir", "updates", "store_dir")
    add_command(
        "status-history", _build_status_history, "data_dir", "updates", "output_dir"
    )
    add_command("quarantine", _quarantine_invalid_rows, "data_dir", "output_dir")
    reports_parser = add_command("run-reports", _run_reports, "data_dir", "output_dir")
    reports_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS)
    )
    reports_parser.add_argument(
        "--refresh", action="store_true", help="also redo current reports"
    )
    reports_parser.add_argument("--order-id", help="the order of the detail report")
    reports_parser.add_argument(
        "--loyal-orders", type=int, help="a repeat customer has more orders"
    )
    reports_parser.add_argument(
        "--high-value", type=int, help="a high-value customer has paid more"
    )
    reports_parser.set_defaults(**ReportParams()._asdict())
    order_parser = add_command("show-order", _show_order, "data_dir", "order_id")
    search_parser = add_command("search-orders", _search_orders, "data_dir")
    search_parser.add_argument("key_column", choices=SEARCH_KEYS)
    search_parser.add_argument("value")
    for subparser in (order_parser, search_parser):
        subparser.add_argument(
            "--output", help="store the rows in this folder instead of printing"
        )
    for subparser in (reports_parser, order_parser, search_parser):
        subparser.add_argument(
            "--layouts", help="folder of the bucketed copies; default: data_dir"
        )

    add_command("explore", _explore, "passengers", "output_dir")
    levels_parser = add_command(
        "level-tables", _write_categorical_tables, "table", "output_dir"
    )
    levels_parser.add_argument(
        "--factors", nargs="+", required=True, help="the columns to encode"
    )
    levels_parser.add_argument(
        "--by", nargs="+", required=True, help="the rows of the crosstabs"
    )

    train_parser = add_command("train", _train, "applications", "model_dir")
    train_parser.add_argument("--trees", type=int, default=TUNED_TREES)
    train_parser.add_argument("--depth", type=int, default=TUNED_DEPTH)
    tune_parser = add_command("tune", _tune, "applications", "model_dir")
    tune_parser.add_argument(
        "--trees", type=int, nargs="+", default=credit_training.TREE_COUNTS
    )
    tune_parser.add_argument(
        "--depths", type=int, nargs="+", default=credit_training.DEPTHS
    )
    tune_parser.add_argument(
        "--fits-at-once",
        type=int,
        default=MAX_CONCURRENT_FITS,
        help="fewer save memory",
    )
    for subparser in (train_parser, tune_parser):
        subparser.add_argument(
            "--log-first", action="store_true", help="fill after the logarithm"
        )
        subparser.add_argument(
            "--partitions", type=int, help="default: from the number of rows"
        )
        subparser.add_argument(
            "--max-training-rows", type=int, help="default: train on all rows"
        )
    add_command("compare", _compare, "applications")
    uploads_parser = add_command(
        "score-uploads", _score_uploads, "uploads", "model_dir", "output_dir"
    )
    table_parser = add_command(
        "score-table", _score_table, "applicants", "model_dir", "output_dir"
    )
    table_parser.add_argument(
        "--keep", nargs="+", default=[], help="id columns to carry over"
    )
    table_parser.add_argument(
        "--markers", nargs="*", default=APPLICANT_NULL_MARKERS, help="texts for missing"
    )
    for subparser in (uploads_parser, table_parser):
        subparser.add_argument(
            "--train-from", help="applications to train on if no model is stored"
        )
    stream_scoring_parser = add_command(
        "stream-scoring", _stream_scoring, "inbox", "model_dir", "output_dir"
    )
    for subparser in (uploads_parser, stream_scoring_parser):
        subparser.add_argument(
            "--any-spelling", action="store_true", help="accept camel-case names"
        )

    for subparser in (
        add_command(
            "stream-status-board",
            _stream_status_board,
            "inbox",
            "data_dir",
            "output_dir",
        ),
        add_command(
            "stream-monthly-sales",
            _stream_monthly_sales,
            "inbox",
            "data_dir",
            "output_dir",
        ),
        add_command(
            "stream-review-scores",
            _stream_review_scores,
            "inbox",
            "data_dir",
            "output_dir",
        ),
        stream_scoring_parser,
    ):
        subparser.add_argument(
            "--interval", help='such as "1 minute"; default: catch up and stop'
        )
    return parser


def _build_problem_spec(args: Arguments) -> Problem:
    return REPAYMENT_PROBLEM._replace(
        log_first=args.log_first,
        n_partitions=args.partitions,
        max_training_rows=args.max_training_rows,
    )


def _load_scoring_model(spark: SparkSession, args: Arguments) -> Model:
    if args.train_from:
        return credit_training.load_or_train(
            _read_credit(spark, args.train_from), args.model_dir
        )
    return load_model(spark, args.model_dir)


def _read_credit(spark: SparkSession, path: str) -> DataFrame:
    if _is_csv(spark, path):
        return read_applicant_csv(spark, path)
    return normalize_applications(spark.read.parquet(path))


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a CSV extension or is a directory containing such files."""
    names = [path.rstrip("/"), *list_names(spark, path)]
    return any(name.endswith((".csv", ".csv.gz")) for name in names)
