"""CLI entry point for all jobs: ``python -m tonemill JOB --input ... --artifacts ...``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any, NamedTuple, NoReturn

from pyspark.sql import DataFrame, SparkSession

from tonemill import queries
from tonemill.errors import TonemillError, UsageError
from tonemill.operators.scoring import PREDICTION_COLUMNS
from tonemill.plans import evaluation, refresh, scoring, training
from tonemill.plans.ingestion import RecordStore
from tonemill.plans.release import Deployment
from tonemill.runtime import write_and_reload
from tonemill.settings import ASCII_WORD, SEED, STEMMERS, FeatureSettings, TextRules
from tonemill.sources import spark_ml
from tonemill.sources.artifacts import ArtifactFolder, open_bundle_source
from tonemill.sources.bundles import BundleSource
from tonemill.sources.reviews import ReviewFiles
from tonemill.sources.tables import RAW_RECORDS_SCHEMA, REQUESTS_SCHEMA, read_stop_words
from tonemill.streaming import requests as request_streams
from tonemill.streaming import reviews as review_streams
from tonemill.streaming.inbox import FileStreamSource

Options = dict[str, dict[str, Any]]

INPUT_OPTIONS = {"--input": {"required": True, "help": "file or folder to read"}}
OUTPUT_OPTIONS = {"--output": {"required": True, "help": "folder for the results"}}
ARTIFACT_OPTIONS = {
    "--artifacts": {"required": True, "help": "artifact folder of the bundle"}
}
BUNDLE_OPTIONS = ARTIFACT_OPTIONS | {
    "--bundle": {
        "help": "take --artifacts as a registry folder, and use its bundle of this name"
    }
}
REVIEW_FILE_OPTIONS = INPUT_OPTIONS | {
    "--format": {"default": "csv", "help": "csv (default), json or parquet"},
    "--csv-has-ids": {
        "action": "store_true",
        "help": "a fourth field holds the review id",
    },
}
ROW_FILE_OPTIONS = INPUT_OPTIONS | {
    "--format": {"default": "parquet", "choices": ["parquet", "json"]}
}
REQUEST_FILE_OPTIONS = INPUT_OPTIONS | {
    "--format": {"default": "parquet", "choices": ["parquet", "json", "csv"]}
}
RECORD_FORMAT_OPTIONS = {
    "--record-format": {"default": "csv", "choices": ["csv", "json"]}
}
STOP_WORD_OPTIONS = {
    "--stop-words": {"help": "table of stop words (default: Spark's English list)"}
}
FEATURE_OPTIONS = STOP_WORD_OPTIONS | {
    "--stemmer": {"default": TextRules.stemmer, "choices": STEMMERS},
    "--token-pattern": {
        "default": ASCII_WORD,
        "help": "what a token is, in lower-cased text",
    },
    "--vocab-size": {
        "type": int,
        "default": FeatureSettings.vocab_size,
        "help": "terms per field",
    },
    "--min-docs": {
        "type": int,
        "default": FeatureSettings.min_docs,
        "help": "reviews per term",
    },
}
TRAINING_OPTIONS = FEATURE_OPTIONS | {
    "--train-share": {"type": float, "default": training.TrainingConfig.train_share},
    "--folds": {"type": int, "default": training.TrainingConfig.n_folds},
    "--seed": {"type": int, "default": SEED},
    "--fit-scope": {
        "default": training.TrainingConfig.fit_scope,
        "choices": training.FIT_SCOPES,
    },
    "--labels": {
        "help": "the classes in order, e.g. 1,2 (default: all labels, commonest first)"
    },
    "--refit": {
        "action": "store_true",
        "help": "use every labelled review; no split or search",
    },
}
RESUME_OPTIONS = {
    "--resume": {
        "action": "store_true",
        "help": "keep what an interrupted run finished",
    }
}
OWN_RULES_OPTIONS = {
    "--own-rules": {
        "action": "store_true",
        "help": "its reader prepares text as it does",
    }
}
REQUEST_TABLE_OPTIONS = {
    "--requests": {"required": True, "help": "Parquet table of requests to answer"}
}
DELIVERY_OPTIONS = {
    "--delivery": {"type": int, "required": True, "help": "number of this delivery"}
}
QUERY_OPTIONS = {
    "--name": {"required": True, "help": "module and function, e.g. quality.roc_auc"},
    "--tables": {"required": True, "help": "folder of the standard tables"},
}
STREAM_OPTIONS = ROW_FILE_OPTIONS | {
    **OUTPUT_OPTIONS,
    "--progress": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--max-files": {
        "type": int,
        "default": FileStreamSource.max_files_per_batch,
        "help": "files per batch",
    },
    "--interval": {
        "help": "keep running at this pace, e.g. '1 minute' (default: catch up, end)"
    },
}


class Job(NamedTuple):
    run: Callable[[SparkSession, Namespace], DataFrame | None]
    options: Options


JOBS: dict[str, Job] = {}


def _register_job(name: str, options: Options) -> Callable[[Callable], Callable]:
    def register(func: Callable) -> Callable:
        JOBS[name] = Job(func, options)
        return func

    return register


@_register_job(
    "train", REVIEW_FILE_OPTIONS | ARTIFACT_OPTIONS | TRAINING_OPTIONS | RESUME_OPTIONS
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit features and three tuned classifiers on review files."""
    folder = ArtifactFolder(spark, args.artifacts)
    return training.train_files(
        _build_review_files(args),
        folder,
        _build_training_config(spark, args),
        args.resume,
    )


@_register_job("evaluate", REVIEW_FILE_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS)
def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the metrics of a saved bundle on review files."""
    return evaluation.evaluate_files(
        _build_review_files(args), _get_bundle_source(spark, args), args.output
    )


@_register_job("score", REQUEST_FILE_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score requests as Positive or Negative."""
    return scoring.score_files(
        args.input, _get_bundle_source(spark, args), args.output, args.format
    )


@_register_job(
    "ask",
    BUNDLE_OPTIONS | {"--title": {"required": True}, "--review": {"required": True}},
)
def _score_single_review(spark: SparkSession, args: Namespace) -> None:
    """Score a single review passed on the command line."""
    scored_df = scoring.score_pairs(
        [(args.title, args.review)], _get_bundle_source(spark, args)
    )
    scored_df.select(
        "sentiment", "label", "support", *PREDICTION_COLUMNS.values()
    ).show()


@_register_job("ingest", ROW_FILE_OPTIONS | RECORD_FORMAT_OPTIONS | OUTPUT_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw records into a review table, quarantining rejected records."""
    RecordStore(spark, args.output).add(
        _read_raw_records(spark, args), args.record_format
    )


@_register_job(
    "train-records",
    ROW_FILE_OPTIONS
    | RECORD_FORMAT_OPTIONS
    | ARTIFACT_OPTIONS
    | OUTPUT_OPTIONS
    | TRAINING_OPTIONS,
)
def _train_records(spark: SparkSession, args: Namespace) -> None:
    """Train directly on raw records."""
    folder = ArtifactFolder(spark, args.artifacts)
    config = _build_training_config(spark, args)
    training.train_records(
        _read_raw_records(spark, args), args.record_format, folder, config, args.output
    )


@_register_job(
    "evaluate-records",
    ROW_FILE_OPTIONS | RECORD_FORMAT_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS,
)
def _evaluate_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a saved bundle directly on raw records."""
    records = _read_raw_records(spark, args)
    source = _get_bundle_source(spark, args)
    return evaluation.evaluate_records(records, args.record_format, source, args.output)


@_register_job(
    "merge-terms",
    REVIEW_FILE_OPTIONS | FEATURE_OPTIONS | OUTPUT_OPTIONS | DELIVERY_OPTIONS,
)
def _merge_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a numbered delivery into stored term counts, and refresh vocabularies and IDF."""
    term_counts = refresh.TermCounts(
        spark, args.output, _build_feature_settings(spark, args)
    )
    quarantine_path = f"{args.output}/set_aside/{args.delivery}"
    reviews = _build_review_files(args).load(
        spark, quarantine_path, label_type="string"
    )
    term_counts.merge(args.delivery, reviews)
    return term_counts.refresh_vocabulary()


@_register_job("rescore", ROW_FILE_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS)
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Score requests with a bundle and upsert the predictions into the results table."""
    requests = spark.read.load(args.input, args.format, REQUESTS_SCHEMA)
    refresh.rescore(
        requests,
        _get_bundle_source(spark, args),
        refresh.get_results_table(spark, args.output),
    )


@_register_job("refresh-lr", REVIEW_FILE_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS)
def _refresh_lr(spark: SparkSession, args: Namespace) -> None:
    """Refit a bundle's logistic regression with a warm start and save to a new artifact folder."""
    bundle = _get_bundle_source(spark, args).load()
    reviews = _build_review_files(args).load(spark, f"{args.output}/set_aside")
    refresh.refresh_logistic_regression(
        reviews, bundle, ArtifactFolder(spark, args.output)
    )


@_register_job(
    "import-models",
    INPUT_OPTIONS
    | ARTIFACT_OPTIONS
    | STOP_WORD_OPTIONS
    | {"--stemmer": {"default": "extended"}},
)
def _import_models(spark: SparkSession, args: Namespace) -> None:
    """Import saved Spark ML models into an artifact folder."""
    rules = TextRules(read_stop_words(spark, args.stop_words), args.stemmer)
    ArtifactFolder(spark, args.artifacts).save(
        spark_ml.import_bundle(spark, args.input, rules)
    )


@_register_job("export-models", BUNDLE_OPTIONS | OUTPUT_OPTIONS | OWN_RULES_OPTIONS)
def _export_models(spark: SparkSession, args: Namespace) -> None:
    """Export a bundle as Spark ML models. Binary models use index 1 for the positive class."""
    bundle = spark_ml.with_positive_last(_get_bundle_source(spark, args).load())
    consumer_rules = bundle.space.rules if args.own_rules else None
    spark_ml.export_bundle(spark, bundle, args.output, consumer_rules)


@_register_job(
    "promote",
    REVIEW_FILE_OPTIONS | BUNDLE_OPTIONS | OUTPUT_OPTIONS | REQUEST_TABLE_OPTIONS,
)
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Deploy a bundle if it is valid and outperforms the current one on the given test reviews."""
    deployment = Deployment(
        spark, args.output, spark.read.load(args.requests, "parquet", REQUESTS_SCHEMA)
    )
    reviews = _build_review_files(args).load(spark, args.output, label_type="string")
    print(deployment.offer(_get_bundle_source(spark, args), reviews).outcome)


@_register_job("stream-score", STREAM_OPTIONS | BUNDLE_OPTIONS)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score requests from a file stream."""
    _run_stream_with_bundle(request_streams.start_scoring, spark, args)


@_register_job("stream-sessions", STREAM_OPTIONS | BUNDLE_OPTIONS)
def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest prediction for each session."""
    _run_stream_with_bundle(request_streams.start_latest_by_session, spark, args)


@_register_job("stream-hours", STREAM_OPTIONS | BUNDLE_OPTIONS)
def _stream_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly request counts by outcome."""
    _run_stream_with_bundle(request_streams.start_hourly_sentiment, spark, args)


@_register_job("stream-evaluate", STREAM_OPTIONS | BUNDLE_OPTIONS)
def _stream_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a bundle's metrics as labelled reviews arrive."""
    _run_stream_with_bundle(review_streams.start_evaluation, spark, args)


@_register_job("stream-ingest", STREAM_OPTIONS | RECORD_FORMAT_OPTIONS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw records from a file stream."""
    query = review_streams.start_ingestion(
        _build_stream_source(spark, args), args.record_format, args.output
    )
    query.awaitTermination()


@_register_job("stream-nb", STREAM_OPTIONS | BUNDLE_OPTIONS)
def _stream_nb(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train naive Bayes in a bundle's feature space as labelled reviews arrive."""
    space = _get_bundle_source(spark, args).space()
    folder = ArtifactFolder(spark, args.output)
    review_streams.start_naive_bayes(
        _build_stream_source(spark, args), space, folder
    ).awaitTermination()


@_register_job("query", QUERY_OPTIONS | OUTPUT_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of standard tables, and write its result as Parquet."""
    result = queries.get_query(args.name)(spark, args.tables)
    return write_and_reload(result, f"{args.output}/{args.name}")


def _get_bundle_source(spark: SparkSession, args: Namespace) -> BundleSource:
    return open_bundle_source(spark, args.artifacts, args.bundle)


def _build_review_files(args: Namespace) -> ReviewFiles:
    return ReviewFiles(args.input, args.format, args.csv_has_ids)


def _read_raw_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.load(args.input, args.format, RAW_RECORDS_SCHEMA)


def _build_feature_settings(spark: SparkSession, args: Namespace) -> FeatureSettings:
    rules = TextRules(
        read_stop_words(spark, args.stop_words), args.stemmer, args.token_pattern
    )
    return FeatureSettings(rules, args.vocab_size, args.min_docs)


def _build_training_config(
    spark: SparkSession, args: Namespace
) -> training.TrainingConfig:
    labels = args.labels.split(",") if args.labels else None
    if args.refit:
        return replace(
            training.TrainingConfig.refit(_build_feature_settings(spark, args)),
            labels=labels,
        )
    return training.TrainingConfig(
        _build_feature_settings(spark, args),
        train_share=args.train_share,
        n_folds=args.folds,
        seed=args.seed,
        fit_scope=args.fit_scope,
        labels=labels,
    )


def _build_stream_source(spark: SparkSession, args: Namespace) -> FileStreamSource:
    return FileStreamSource(
        spark, args.input, args.progress, args.format, args.max_files, args.interval
    )


def _run_stream_with_bundle(
    start_query: Callable, spark: SparkSession, args: Namespace
) -> None:
    start_query(
        _build_stream_source(spark, args), _get_bundle_source(spark, args), args.output
    ).awaitTermination()


class _Parser(ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise UsageError(f"{message}\n{self.format_usage()}")


def _parse(argv: Sequence[str]) -> Namespace:
    parser = _Parser(
        prog="tonemill", description="Review sentiment classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for flag, kwargs in job.options.items():
            job_parser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def run_job(spark: SparkSession, job: str, **options: Any) -> DataFrame | None:
    """Run a named job in an existing Spark session, taking CLI options as keyword arguments."""
    argv = [job]
    for name, value in options.items():
        flag = f"--{name.replace('_', '-')}"
        if value is not None and value is not False:
            argv.append(flag if value is True else f"{flag}={value}")
    args = _parse(argv)
    return JOBS[job].run(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line. Arguments are validated before Spark starts."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    try:
        args = _parse(sys.argv[1:] if argv is None else argv)
        builder = SparkSession.builder.appName(f"tonemill {args.job}")
        with builder.getOrCreate() as spark:
            JOBS[args.job].run(spark, args)
    except TonemillError as error:
        print(f"tonemill: {error}", file=sys.stderr)
        return 2 if isinstance(error, UsageError) else 1
    return 0
