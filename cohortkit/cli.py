"""Command-line interface for the batch jobs: `python -m cohortkit <job> --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortkit.modeling.bands import ScoreBands
from cohortkit.modeling.classifier import MAX_ROUNDS, PATIENCE, TrainingLimits
from cohortkit.modeling.propensity import ModelStore, PropensityModel
from cohortkit.modeling.tuning import TRIALS
from cohortkit.operators import churn
from cohortkit.operators.features import Recipe
from cohortkit.operators.reports import format_report
from cohortkit.operators.snapshots import Calendar
from cohortkit.operators.transactions import (
    Roles,
    apply_column_mapping,
    profile_transactions,
)
from cohortkit.operators.vintages import GAP_FILL_MODES
from cohortkit.plans import (
    comparison,
    ingestion,
    rescoring,
    scoring,
    segmentation,
    training,
    valuation,
)
from cohortkit.session import build_session
from cohortkit.sources.csv_files import load_transactions
from cohortkit.sources.deliveries import POS_COLUMN_MAPPING
from cohortkit.sources.stored import SnapshotTable, StoredTable

JobHandler = Callable[[SparkSession, argparse.Namespace], None]


def _roles_from_args(args: argparse.Namespace) -> Roles:
    return Roles(
        args.customer_id, args.transaction_id, args.transaction_date, args.amount
    )


def _read_transactions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    column_mapping = replace(_roles_from_args(args), date_format=args.date_format)
    if args.format == "csv":
        return load_transactions(
            spark, args.input, column_mapping, args.schema, multiLine=args.multi_line
        )
    if args.format == "ingested":
        return ingestion.LoadedPurchases(spark, args.input).transactions()
    return apply_column_mapping(spark.read.parquet(args.input), column_mapping)


def _calendar_from_args(args: argparse.Namespace) -> Calendar:
    if args.until is None:
        return Calendar(args.snapshot)
    return Calendar.every(args.step_days, args.snapshot, args.until)


def _model(spark: SparkSession, args: argparse.Namespace) -> PropensityModel:
    model = ModelStore(spark, args.model).load()
    edges = args.band_edges or model.bands.edges
    names = args.band_names or model.bands.names
    return replace(model, bands=ScoreBands(tuple(edges), tuple(names)))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered CSV files into a table, setting bad lines aside."""
    loaded = ingestion.ingest_purchase_files(
        spark, args.input, args.output, _roles_from_args(args)
    )
    loaded.quarantined().groupBy("reason").count().show()


def describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a source's size, date range and unusable rows."""
    profile_transactions(_read_transactions(spark, args)).show()


def segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every customer's RFM segment at the snapshots that the output still lacks."""
    transactions = _read_transactions(spark, args)
    segmentation.backfill_segments(
        transactions, args.output, _calendar_from_args(args), args.lookback_days
    )


def churn_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every customer's churn features."""
    features = churn.churn_features(
        _read_transactions(spark, args), args.cutoffs, args.recent_days
    )
    StoredTable(spark, args.output).replace(features)


def training_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store features and repurchase outcomes per customer and snapshot."""
    feature_config = Recipe(
        args.lookback_days,
        args.horizon_days,
        args.min_spend,
        args.attributes,
        args.point_in_time,
    )
    training.build_training_table(
        _read_transactions(spark, args),
        args.output,
        _calendar_from_args(args),
        args.training_end,
        feature_config,
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune a repurchase model on a stored training table, publish it and print its reports."""
    store = ModelStore(spark, args.output)
    table = SnapshotTable(spark, args.input)
    training.train_propensity_model(
        table.read(),
        store,
        recipe=Recipe(**table.settings()),
        trials=args.trials,
        max_rounds=args.max_rounds,
        patience=args.patience,
        limits=TrainingLimits(
            args.max_training_rows, args.max_bins, args.min_leaf_rows
        ),
    )
    for report_name in ("roc_auc", "classification", "importances"):
        store.report(report_name).show(truncate=False)
    for report_name, sort_column in (
        ("bands", "purchase_rate"),
        ("rfm_scores", "rfm_score_int"),
    ):
        format_report(store.report(report_name).orderBy(sort_column)).show(
            truncate=False
        )


def import_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a model that was trained elsewhere, from Parquet tables of its nodes and levels."""
    nodes = spark.read.parquet(args.nodes)
    levels = spark.read.parquet(args.levels)
    ModelStore(spark, args.output).publish(PropensityModel.from_tables(nodes, levels))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every customer's score and band at each snapshot."""
    transactions = _read_transactions(spark, args)
    model = _model(spark, args)
    scoring.backfill_scores(transactions, model, args.output, _calendar_from_args(args))


def value(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit each band's spend curve, and store the curves and every customer's projected value."""
    transactions = _read_transactions(spark, args)
    model = _model(spark, args)
    result = valuation.value_segments(
        transactions, model, args.snapshot, args.output, args.gap_fill
    )
    customer_values = result.customer_values(args.horizon_weeks)
    StoredTable(spark, f"{args.output}/customers").replace(customer_values)
    result.parameters.show(truncate=False)


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files, apply corrections, rescore every customer and count the changes of band."""
    original = spark.read.parquet(args.input)
    corrections = spark.read.parquet(args.corrections)
    scores = rescoring.load_and_rescore(
        original,
        args.deliveries,
        corrections,
        _model(spark, args),
        args.snapshot,
        args.output,
    )
    scores.groupBy("previous_band", "band").count().show()


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store how well score bands and RFM segments forecast their customers' spend."""
    transactions = _read_transactions(spark, args)
    model = _model(spark, args)
    cohorts = comparison.compare_segmentations(
        transactions, model, _calendar_from_args(args)
    )
    stored = StoredTable(spark, args.output).replace(cohorts).read()
    errors = stored.select("segmentation", "snapshot_date", "error_share").distinct()
    errors.groupBy("segmentation").avg("error_share").show()


def _add_role_arguments(parser: argparse.ArgumentParser, defaults: Roles) -> None:
    for canonical_name, source_column in defaults.columns().items():
        flag = f"--{canonical_name.replace('_', '-')}"
        parser.add_argument(
            flag, default=source_column, metavar="COLUMN", help="default: %(default)s"
        )


def _add_source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="path of the transactions")
    parser.add_argument(
        "--format", choices=["parquet", "csv", "ingested"], default="parquet"
    )
    parser.add_argument(
        "--date-format", default=Roles.date_format, help="for dates held as text"
    )
    parser.add_argument(
        "--schema", help="for CSV: all columns, as 'name type, ...'; else inferred"
    )
    parser.add_argument(
        "--multi-line",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="for CSV: allow quoted line breaks; without them large files can be split",
    )
    _add_role_arguments(parser, Roles())


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to store the result in")


def _add_calendar(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--snapshot", required=True, help="the only or first date, as yyyy-mm-dd"
    )
    parser.add_argument("--until", help="repeat the snapshot while before this date")
    parser.add_argument("--step-days", type=int, default=14)


def _add_model(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, help="folder that a model was published in"
    )
    parser.add_argument(
        "--band-edges", type=float, nargs="+", help="replace the saved edges"
    )
    parser.add_argument("--band-names", nargs="+", help="replace the saved names")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortkit", description="Customer analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(handler: JobHandler, *option_groups) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(job)
        return job

    job = add_job(ingest, _add_output)
    job.add_argument("input", help="a CSV file, or a folder of them")
    _add_role_arguments(job, POS_COLUMN_MAPPING)

    add_job(describe, _add_source)

    job = add_job(segment, _add_source, _add_calendar, _add_output)
    job.add_argument("--lookback-days", type=int, help="default: all history")

    job = add_job(churn_features, _add_source, _add_output)
    job.add_argument(
        "--cutoffs", nargs="+", help="default: the latest time in the data"
    )
    job.add_argument("--recent-days", type=int, nargs="+", default=churn.RECENT_DAYS)

    job = add_job(training_table, _add_source, _add_calendar, _add_output)
    job.add_argument("--training-end", help="keep only the snapshots before this date")
    job.add_argument("--horizon-days", type=int, default=Recipe.horizon_days)
    job.add_argument("--lookback-days", type=int, help="default: all history")
    job.add_argument(
        "--min-spend", type=float, help="the least total that is a repurchase"
    )
    job.add_argument(
        "--attributes", nargs="*", default=Recipe.attributes, metavar="COLUMN"
    )
    job.add_argument(
        "--point-in-time", action="store_true", help="attributes as known back then"
    )

    job = add_job(train, _add_output)
    job.add_argument("input", help="output folder of the training-table job")
    job.add_argument("--trials", type=int, default=TRIALS)
    job.add_argument("--max-rounds", type=int, default=MAX_ROUNDS)
    job.add_argument(
        "--patience", type=int, default=PATIENCE, help="idle rounds before a stop"
    )
    job.add_argument(
        "--max-training-rows",
        type=int,
        default=TrainingLimits.max_training_rows,
        help="fit on a sample of about this many rows, or on all with 0; every row is scored",
    )
    job.add_argument("--max-bins", type=int, default=TrainingLimits.max_bins)
    job.add_argument("--min-leaf-rows", type=int, default=TrainingLimits.min_leaf_rows)

    job = add_job(import_model, _add_output)
    job.add_argument("--nodes", required=True)
    job.add_argument("--levels", required=True)

    add_job(score, _add_source, _add_model, _add_calendar, _add_output)

    job = add_job(value, _add_source, _add_model, _add_output)
    job.add_argument(
        "--snapshot", required=True, help="the date at which to score, as yyyy-mm-dd"
    )
    job.add_argument("--horizon-weeks", type=int, default=56)
    job.add_argument(
        "--gap-fill", choices=GAP_FILL_MODES, default="carry", help="for silent weeks"
    )

    job = add_job(rescore, _add_model, _add_output)
    job.add_argument("input", help="Parquet table of the original purchases")
    job.add_argument(
        "--deliveries", required=True, help="a CSV file, or a folder of them"
    )
    job.add_argument(
        "--corrections", required=True, help="Parquet table of corrections"
    )
    job.add_argument(
        "--snapshot", required=True, help="the date at which to score, as yyyy-mm-dd"
    )

    add_job(compare, _add_source, _add_model, _add_calendar, _add_output)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
