"""Predict how users will rate businesses. Paths may be on any file system that Spark can reach."""

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starblend import queries
from starblend.functions.similarity import NEIGHBOR_THRESHOLD
from starblend.operators.boosting import BoostingSettings
from starblend.operators.explanations import effect_curves, score_contributions
from starblend.operators.features import FeatureTables
from starblend.operators.forest import Forest
from starblend.operators.item_cf import NeighborIndex
from starblend.plans import file_jobs, refresh
from starblend.plans.backfill import DailyBackfill
from starblend.plans.erasure import ACTIVITY_TABLES, ActivityStore
from starblend.plans.file_jobs import FileOptions
from starblend.plans.hybrid import HybridSettings, build_training_rows
from starblend.plans.resumable import ResumableHybridJob, trained_model
from starblend.plans.retraining import ModelVersions
from starblend.queries import inputs
from starblend.session import build_session
from starblend.sources.feeds import FEEDS, JSON_FEEDS
from starblend.sources.scratch import materialize
from starblend.sources.tables import (
    Feeds,
    read_table,
    read_table_all_columns,
    stream_table,
)
from starblend.streaming.features import ItemFeatures, MonthlyTips, UserTips
from starblend.streaming.ingest import FeedIngest
from starblend.streaming.job import LARGE_STATE_SETTINGS, StreamingJob, run_stream
from starblend.streaming.ratings import RatingMatrix, RatingMeans
from starblend.streaming.scoring import CfScoring, ErrorMonitor, HybridScoring

_TABLE_STREAMS = {
    "ingest": FeedIngest,
    "ratings": RatingMatrix,
    "means": RatingMeans,
    "item-features": ItemFeatures,
    "user-tips": UserTips,
    "monthly-tips": MonthlyTips,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `starblend.queries`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        if module is not inputs
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _file_options(args: Namespace) -> FileOptions:
    feeds = dict(FEEDS)
    for name, file_name in args.file or ():
        feeds[name] = replace(feeds[name], file_name=file_name)
    for key, json_name in args.field or ():
        name, column = key.split(".")
        feeds[name] = feeds[name].with_json_names({column: json_name})
    return FileOptions(args.strict, args.quarantine, not args.parts, feeds)


def _boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(BoostingSettings)
        }
    )


def _hybrid_settings(args: Namespace) -> HybridSettings:
    return HybridSettings(
        args.as_of,
        _boosting_settings(args),
        args.threshold,
        args.extended,
        args.max_neighbors,
    )


def _run_streaming_job(spark: SparkSession, job: StreamingJob, args: Namespace) -> None:
    run_stream(
        job.writer(*(stream_table(spark, args.landing, name) for name in job.inputs)),
        args.every,
    )


def _hybrid(spark: SparkSession, args: Namespace) -> None:
    """Read raw files and write hybrid predictions as CSV."""
    file_jobs.run_hybrid_job(
        spark,
        args.folder,
        args.pairs,
        args.output,
        _hybrid_settings(args),
        _file_options(args),
    )


def _cf(spark: SparkSession, args: Namespace) -> None:
    """Read ratings and pairs and write collaborative filtering predictions as CSV."""
    file_jobs.run_cf_job(
        spark,
        args.ratings,
        args.pairs,
        args.output,
        args.threshold,
        _file_options(args),
    )


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build and write feature tables from raw JSON feeds."""
    file_jobs.run_feature_job(
        spark, args.folder, args.pairs, args.as_of, args.output, _file_options(args)
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate a directory of raw files and quarantine invalid lines."""
    rejected = file_jobs.validate_delivery(
        spark, args.folder, args.quarantine, _file_options(args)
    )
    rejected.groupBy("feed", "reason").count().orderBy("feed", "reason").show(100)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Show the RMSE and error distribution of a predictions file against labelled pairs."""
    file_jobs.evaluate_predictions_file(spark, args.predictions, args.pairs).show()


def _staged(spark: SparkSession, args: Namespace) -> None:
    """Compute hybrid predictions from Parquet tables, resuming any earlier run in the same output directory."""
    tables = (
        inputs.ratings(spark, args.tables),
        Feeds.read(spark, args.tables),
        inputs.requests(spark, args.tables),
    )
    print(
        "stages run:",
        ", ".join(
            ResumableHybridJob(args.output, *tables, _hybrid_settings(args)).run()
        )
        or "none",
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a model versioned by as-of date, and promote it if it outperforms the live model on the labelled pairs."""
    tables = FeatureTables.build(Feeds.read(spark, args.tables), args.as_of)
    version = args.as_of.isoformat()
    versions = ModelVersions(spark, args.models)
    ratings = inputs.ratings(spark, args.tables)
    versions.train(
        version, lambda: build_training_rows(ratings, tables), _boosting_settings(args)
    )
    test_df = build_training_rows(inputs.labelled_pairs(spark, args.tables), tables)
    versions.challenge(versions.live() or version, version, test_df).show()


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write per-pair feature contributions and feature effect curves for a saved model."""
    forest = Forest.load(spark, args.model)
    tables = FeatureTables.build(Feeds.read(spark, args.tables), args.as_of, True)
    train_df = build_training_rows(inputs.ratings(spark, args.tables), tables)
    pairs = materialize(
        tables.attach(inputs.requests(spark, args.tables)), "pair-features"
    )
    for name, report in (
        ("contributions", score_contributions),
        ("curves", effect_curves),
    ):
        report(forest, train_df, pairs, forest.features).write.parquet(
            f"{args.output}/{name}"
        )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users without a profile from the activity store. The first run initializes the store from the tables."""
    store = ActivityStore(spark, args.store)
    if not store.exists():
        store.create(
            {
                name: read_table_all_columns(spark, args.tables, name)
                for name in ACTIVITY_TABLES
            }
        )
    store.erase(
        store.users_without_account(read_table(spark, args.tables, "user_profiles"))
    )
    for path in store.superseded_files():
        print("still to be deleted:", path)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score each day's requests using ratings as of the start of that day, skipping completed days."""
    job = DailyBackfill(
        inputs.ratings(spark, args.tables),
        read_table(spark, args.tables, "score_pairs"),
        args.output,
    )
    print("days scored:", ", ".join(map(str, job.run(args.day))) or "none")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge tables of new ratings and profiles into the stored matrix, similarities and profiles."""
    ratings = inputs.ratings(spark, args.tables)
    profiles = inputs.profiles(spark, args.tables)
    refresh.merge_increment(args.store, ratings, *profiles)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in the landing directories."""
    for key, value in LARGE_STATE_SETTINGS.items():
        spark.conf.set(key, spark.sparkContext.getConf().get(key, value))
    _run_streaming_job(spark, _TABLE_STREAMS[args.name](spark, args.output), args)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score streaming requests with collaborative filtering, or with the hybrid model if given a trained run."""
    index = NeighborIndex.build(inputs.ratings(spark, args.tables))
    if args.trained:
        _run_streaming_job(
            spark,
            HybridScoring(
                spark, args.output, index, trained_model(spark, args.trained)
            ),
            args,
        )
    else:
        _run_streaming_job(spark, CfScoring(spark, args.output, index), args)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Track daily request volume and collaborative filtering error as requests arrive."""
    _run_streaming_job(
        spark,
        ErrorMonitor(
            spark, args.output, NeighborIndex.build(inputs.ratings(spark, args.tables))
        ),
        args,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over Parquet tables and write the result to a new Parquet directory."""
    get_builtin_queries()[args.name](spark, args.tables).write.parquet(args.output)


def _make_key_value_parser(
    valid_keys: Sequence[str],
) -> Callable[[str], tuple[str, str]]:
    def parse(text: str) -> tuple[str, str]:
        key, _, value = text.partition("=")
        if key not in valid_keys or not value:
            raise ArgumentTypeError(
                f"expected KEY=NAME with a KEY among {', '.join(valid_keys)}"
            )
        return key, value

    return parse


def _add_file_options(
    hybrid: ArgumentParser,
    cf: ArgumentParser,
    features: ArgumentParser,
    check: ArgumentParser,
):
    parse_feed = _make_key_value_parser(list(FEEDS))
    parse_field = _make_key_value_parser(
        [
            f"{json_feed.name}.{column}"
            for json_feed in JSON_FEEDS
            for column in json_feed.columns
        ]
    )
    for parser in (hybrid, cf, features, check):
        parser.set_defaults(file=None, field=None, parts=False)
        parser.add_argument(
            "--strict", action="store_true", help="stop at a rejected line"
        )
    for parser in (hybrid, features, check):
        parser.add_argument(
            "--file",
            type=parse_feed,
            action="append",
            metavar="FEED=NAME",
            help="a feed's file name",
        )
        parser.add_argument(
            "--field",
            type=parse_field,
            action="append",
            metavar="FEED.COLUMN=NAME",
            help="a field's name",
        )
    for parser in (hybrid, cf, features):
        parser.add_argument(
            "--quarantine", help="where rejected lines go (default: OUTPUT.quarantine)"
        )
    for parser in (hybrid, cf):
        parser.add_argument(
            "--parts",
            action="store_true",
            help="write a folder of ordered parts, not one file",
        )


def _add_model_options(
    hybrid: ArgumentParser,
    cf: ArgumentParser,
    features: ArgumentParser,
    staged: ArgumentParser,
):
    for parser in (hybrid, cf, staged):
        parser.add_argument(
            "--threshold",
            type=float,
            default=NEIGHBOR_THRESHOLD,
            help="default: %(default)s",
        )
    as_of = {"type": date.fromisoformat, "metavar": "DATE"}
    for parser in (hybrid, features):
        parser.add_argument(
            "--as-of",
            **as_of,
            default=date.today(),
            help="day counts run to it (default: today)",
        )
    staged.add_argument(
        "--as-of",
        **as_of,
        required=True,
        help="day counts run to it; a restart needs the same",
    )
    for parser in (hybrid, staged):
        parser.add_argument(
            "--extended",
            action="store_true",
            help="add the sixteen rating statistics as features",
        )
        parser.add_argument(
            "--max-neighbors",
            type=int,
            help="neighbors for full trust (default: the batch's most)",
        )
        _add_boosting_options(parser)


def _add_boosting_options(parser: ArgumentParser) -> None:
    for setting in fields(BoostingSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=setting.type,
            default=setting.default,
            help="default: %(default)s",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starblend", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable, *paths: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    hybrid = add_command(_hybrid, "folder", "pairs", "output")
    cf = add_command(_cf, "ratings", "pairs", "output")
    features = add_command(_features, "folder", "pairs", "output")
    _add_file_options(hybrid, cf, features, add_command(_check, "folder", "quarantine"))
    add_command(_evaluate, "predictions", "pairs")
    _add_model_options(hybrid, cf, features, add_command(_staged, "tables", "output"))
    retrain = add_command(_retrain, "tables", "models")
    for command in (retrain, add_command(_explain, "tables", "model", "output")):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            metavar="DATE",
            required=True,
            help="day counts run to it",
        )
    _add_boosting_options(retrain)
    backfill = add_command(_backfill, "tables", "output")
    backfill.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="score this day again, and no other",
    )
    add_command(_refresh, "tables", "store")
    add_command(_erase, "tables", "store")
    stream = add_command(_stream, "landing", "output", names=list(_TABLE_STREAMS))
    score = add_command(_score, "tables", "landing", "output")
    score.add_argument(
        "--trained",
        metavar="FOLDER",
        help="the output of a staged run, for its model and features",
    )
    for command in (
        stream,
        score,
        add_command(_monitor, "tables", "landing", "output"),
    ):
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, e.g. '1 minute' (default: catch up, stop)",
        )
    add_command(_query, "tables", "output", names=sorted(get_builtin_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Invalid settings, paths or input lines produce a one-line error."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"starblend: {error}", file=sys.stderr)
        return 1
    return 0
