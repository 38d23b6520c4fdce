"""Command-line interface: ``python -m couponcast <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from couponcast.jobs.backtest import backtest
from couponcast.jobs.end_to_end import STEPS, run
from couponcast.jobs.extract import extract, read_combined_log
from couponcast.jobs.feature_files import SplitFolders, export_components
from couponcast.jobs.ingest import ingest_feed
from couponcast.jobs.merge import CorrectedLog, ReceiptCounts
from couponcast.jobs.score import score, score_later_receipts, score_unblended
from couponcast.jobs.stores import FeatureStore
from couponcast.jobs.train import train, train_from_files
from couponcast.jobs.training_set import store_training_set
from couponcast.models.settings import PROFILES
from couponcast.models.trees import TreeModel
from couponcast.operators.blending import SAVED_MODEL_WEIGHTS, TRAINING_WEIGHTS, Weights
from couponcast.plans.catalog import all_queries
from couponcast.session import build_session
from couponcast.sources.csv_logs import read_csv_log
from couponcast.sources.lines import FEEDS
from couponcast.sources.stored import store
from couponcast.sources.tables import (
    LOG_CORRECTIONS,
    LOG_LINES,
    LOGGED_SCORES,
    NEXT_RECEIPTS,
    OFFLINE_LOG,
    ONLINE_LOG,
    SCORING_RECEIPTS,
)
from couponcast.sources.versions import VersionedFolder
from couponcast.streaming.aggregates import CouponEntities, DailyRedemptions, UserCounts
from couponcast.streaming.ingest import FeedLoader
from couponcast.streaming.scoring import (
    AccuracyMonitor,
    ReceiptScorer,
    save_receipt_model,
)

Arguments = argparse.Namespace

FOLDER_HELP = {
    "data": "folder of the input tables",
    "features": "folder of the extracted features",
    "models": "folder of the saved models",
    "output": "folder to write to",
}
CSV_LOGS = {
    "offline": OFFLINE_LOG,
    "online": ONLINE_LOG,
    "scoring": SCORING_RECEIPTS,
    "next": NEXT_RECEIPTS,
}
STREAMS = {
    "feeds": (FeedLoader, [LOG_LINES]),
    "user-counts": (UserCounts, [OFFLINE_LOG]),
    "coupons": (CouponEntities, [OFFLINE_LOG]),
    "daily-redemptions": (DailyRedemptions, [OFFLINE_LOG]),
    "accuracy": (AccuracyMonitor, [LOGGED_SCORES, OFFLINE_LOG]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("couponcast").setLevel(logging.INFO)
    args.handler(
        SparkSession.getActiveSession() or build_session(f"couponcast-{args.command}"),
        args,
    )


def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Turn a CSV log into an input table."""
    source = CSV_LOGS[args.log]
    read_csv_log(spark, args.path, source).write.parquet(source.path(args.data))


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Turn the logs into train and test tables of principal components."""
    components = (
        FeatureStore(spark, args.axes_from).load().components
        if args.axes_from
        else None
    )
    features = extract(spark, args.data, args.features, args.train_only, components)
    if args.csv:
        print(*export_components(features, args.csv))


def _build_training_set(spark: SparkSession, args: Arguments) -> None:
    """Store train and test tables of the histories that were known on each receipt's day."""
    store_training_set(read_combined_log(spark, args.data), args.output)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save five models, and write blended predictions."""
    train(
        spark,
        args.data,
        args.features,
        args.models,
        args.output,
        PROFILES[args.profile],
        Weights(*args.weights),
    )


def _train_from_csv(spark: SparkSession, args: Arguments) -> None:
    """Train and save the three blended models from the folders that `extract --csv` printed, and write predictions."""
    folders = SplitFolders(args.train, args.test)
    profile = PROFILES[args.profile]
    train_from_files(
        spark,
        args.data,
        folders,
        args.models,
        args.output,
        profile,
        Weights(*args.weights),
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Write blended predictions from saved models."""
    score(
        spark,
        args.data,
        args.features,
        args.models,
        args.output,
        Weights(*args.weights),
    )


def _score_next(spark: SparkSession, args: Arguments) -> None:
    """Write blended predictions for a later month's receipts from the saved axes and models."""
    NEXT_RECEIPTS.check(spark, args.data)
    log = read_combined_log(spark, args.data)
    receipts = NEXT_RECEIPTS.read(spark, args.data)
    score_later_receipts(
        log, receipts, args.models, args.output, Weights(*args.weights)
    )


def _score_unblended(spark: SparkSession, args: Arguments) -> None:
    """Store each receipt's scores from the saved regression tree and deep forest."""
    store(score_unblended(spark, args.data, args.features, args.models), args.output)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Extract, train and score, resuming whatever the output folder already holds."""
    run(spark, args.data, args.output, PROFILES[args.profile], args.stop_after)


def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Train on the receipts before a day, and judge the blend on the later ones."""
    scores = backtest(
        OFFLINE_LOG.read(spark, args.data),
        args.cutoff,
        args.output,
        PROFILES[args.profile],
    )
    store(scores, f"{args.output}/scores")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load one feed's exported lines, quarantining the malformed ones."""
    ingest_feed(LOG_LINES.read(spark, args.data), args.feed, args.output)


def _merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections into the stored offline log, storing the log first if need be."""
    log = CorrectedLog(spark, args.output)
    if not log.table.exists():
        log.create(OFFLINE_LOG.read(spark, args.data))
    log.merge(LOG_CORRECTIONS.read(spark, args.data))


def _merge_counts(spark: SparkSession, args: Arguments) -> None:
    """Add the scoring set to the stored counts, counting the offline log first if need be."""
    counts = ReceiptCounts(spark, args.output)
    if not counts.table.exists():
        counts.create(OFFLINE_LOG.read(spark, args.data))
    counts.merge(SCORING_RECEIPTS.read(spark, args.data), args.batch)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a stored table current as input files arrive."""
    job_cls, sources = STREAMS[args.job]
    streams = (source.stream(spark, args.data) for source in sources)
    job_cls(spark, args.output).start(*streams, interval=args.every).awaitTermination()


def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score receipts as they arrive, fitting and saving a forest first if need be."""
    model_versions = VersionedFolder(spark, f"{args.models}/receipt_forest")
    if not model_versions.exists():
        save_receipt_model(
            OFFLINE_LOG.read(spark, args.data),
            model_versions,
            PROFILES[args.profile].forest,
        )
    scorer = ReceiptScorer(spark, args.output, TreeModel.load(model_versions.latest()))
    scorer.start(
        SCORING_RECEIPTS.stream(spark, args.data), interval=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show its first rows or store them all."""
    query = all_queries()[args.name]
    result = query.run(
        spark,
        args.data,
        **({"profile": PROFILES[args.profile]} if query.fits_models else {}),
    )
    if args.output:
        store(result, args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "couponcast", description="Coupon redemption analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(handler=handler)
        for folder in folders:
            command_parser.add_argument(
                f"--{folder}", required=True, help=FOLDER_HELP[folder]
            )
        return command_parser

    import_cmd = add_command("import-csv", _import_csv, "data")
    import_cmd.add_argument("log", choices=CSV_LOGS)
    import_cmd.add_argument("path", help="a CSV file, or a folder of them")

    extract_cmd = add_command("extract", _extract, "data", "features")
    extract_cmd.add_argument(
        "--csv",
        metavar="FOLDER",
        help="also export train and test CSV, and print their folders",
    )
    pca_group = extract_cmd.add_mutually_exclusive_group()
    pca_group.add_argument(
        "--train-only",
        action="store_true",
        help="fit the axes on the training rows alone",
    )
    pca_group.add_argument(
        "--axes-from",
        metavar="FEATURES",
        help="project on the axes of an earlier extraction",
    )

    train_cmd = add_command("train", _train, *FOLDER_HELP)
    train_csv_cmd = add_command(
        "train-from-csv", _train_from_csv, "data", "models", "output"
    )
    for split in SplitFolders._fields:
        train_csv_cmd.add_argument(split, help=f"folder of the {split} CSV")
    score_cmd = add_command("score", _score, *FOLDER_HELP)
    score_next_cmd = add_command("score-next", _score_next, "data", "models", "output")
    add_command("score-unblended", _score_unblended, *FOLDER_HELP)
    for blend_cmd in (train_cmd, train_csv_cmd, score_cmd, score_next_cmd):
        weights = (
            TRAINING_WEIGHTS
            if blend_cmd in (train_cmd, train_csv_cmd)
            else SAVED_MODEL_WEIGHTS
        )
        blend_cmd.add_argument(
            "--weights", nargs=3, type=float, default=weights, metavar=Weights._fields
        )

    run_cmd = add_command("run", _run, "data", "output")
    run_cmd.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])
    backtest_cmd = add_command("backtest", _backtest, "data", "output")
    backtest_cmd.add_argument(
        "cutoff", type=dt.date.fromisoformat, help="first receipt day to predict"
    )
    stream_scores_cmd = add_command(
        "stream-scores", _stream_scores, "data", "models", "output"
    )
    query_cmd = add_command("query", _query, "data")
    for fit_cmd in (
        train_cmd,
        train_csv_cmd,
        run_cmd,
        backtest_cmd,
        stream_scores_cmd,
        query_cmd,
    ):
        fit_cmd.add_argument(
            "--profile",
            choices=PROFILES,
            default="full",
            help="model sizes (default: full)",
        )

    add_command("training-set", _build_training_set, "data", "output")
    add_command("ingest", _ingest, "data", "output").add_argument("feed", choices=FEEDS)
    add_command("merge-corrections", _merge_corrections, "data", "output")
    add_command("merge-counts", _merge_counts, "data", "output").add_argument(
        "batch", help="a name such as 2024-07"
    )

    stream_cmd = add_command("stream", _stream, "data", "output")
    stream_cmd.add_argument("job", choices=STREAMS)
    for interval_cmd in (stream_cmd, stream_scores_cmd):
        interval_cmd.add_argument(
            "--every",
            help="an interval such as '5 minutes'; without it, catch up and stop",
        )

    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument("--output", help=FOLDER_HELP["output"])
    query_cmd.epilog = "\n".join(
        f"{name}: {query.summary}" for name, query in all_queries().items()
    )
    return parser
