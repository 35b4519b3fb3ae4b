"""End-to-end tests that run CLI jobs by name with path arguments."""

import json
import shutil

import pytest

from tests.support import rows
from tonemill.cli import JOBS, main, run_job
from tonemill.errors import BundleError, UsageError
from tonemill.plans.scoring import score_pairs
from tonemill.sources.artifacts import SCHEMAS, ArtifactFolder

# Synthetic reviews, followed by one unlabeled and one malformed record.
LINES = [
    *(f'2,"Superb, really","loved it, {n} times over"' for n in range(25)),
    *(f'1,"Awful","broken after {n} days"' for n in range(20)),
    ',"Hm","no label"',
    "1,too few",
]


def write_json_lines(path, records):
    path.mkdir()
    (path / "part.json").write_text("\n".join(map(json.dumps, records)))
    return path


@pytest.fixture
def review_file(tmp_path):
    (tmp_path / "reviews.csv").write_text("\n".join(LINES))
    return tmp_path / "reviews.csv"


@pytest.fixture
def request_files(tmp_path):
    requests = [
        {"request_id": 1, "title": "good", "review": ""},
        {"request_id": 2, "title": "bad"},
    ]
    return write_json_lines(tmp_path / "requests", requests)


@pytest.mark.parametrize("job", JOBS)
def test_rejects_missing_arguments_before_starting_spark(job, capsys):
    assert main([job]) == 2
    assert "arguments are required" in capsys.readouterr().err


def test_rejects_unknown_job(spark):
    with pytest.raises(UsageError, match="invalid choice"):
        run_job(spark, "serve")


def test_train_evaluate_and_score_from_csv(spark, tmp_path, review_file):
    artifacts_dir = tmp_path / "model"
    report_dir = tmp_path / "report"
    run_job(
        spark,
        "train",
        input=review_file,
        artifacts=artifacts_dir,
        refit=True,
        stemmer="extended",
    )
    assert {path.name for path in artifacts_dir.iterdir()} == {
        *SCHEMAS,
        "reports",
        "set_aside",
    }
    assert rows(spark.read.parquet(str(artifacts_dir / "reports/parts"))) == [
        ("train", 45)
    ]
    quarantine_df = spark.read.parquet(str(artifacts_dir / "set_aside/quarantine"))
    assert rows(quarantine_df, "line_no", "status") == [
        (46, "bad_label"),
        (47, "malformed"),
    ]

    run_job(
        spark, "evaluate", input=review_file, artifacts=artifacts_dir, output=report_dir
    )
    (metrics_file,) = report_dir.glob("metrics/*.csv")
    assert "Ensemble,46,1,0.978261," in metrics_file.read_text()

    pairs = [("superb", ""), ("", "Broken!"), (None, "loved")]
    predictions_df = score_pairs(pairs, ArtifactFolder(spark, str(artifacts_dir)))
    assert rows(predictions_df, "request_id", "sentiment") == [
        (0, "Positive"),
        (1, "Negative"),
        (2, None),
    ]


def test_score_rerun_overwrites_only_predictions(
    spark, tmp_path, request_files, tiny_artifacts
):
    options = {"format": "json", "artifacts": tiny_artifacts.path, "output": tmp_path}
    for _ in range(2):
        run_job(spark, "score", input=request_files, **options)
    scored_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "answers" / f"status={status}"))
        for status in ("scored", "rejected")
    )
    assert rows(scored_df, "request_id", "title", "sentiment") == [
        (1, "good", "Positive")
    ]
    assert rows(rejected_df, "request_id", "title") == [(2, "bad")]
    assert request_files.exists()


def test_ask_prints_sentiment_for_single_review(spark, tiny_artifacts, capsys):
    run_job(spark, "ask", artifacts=tiny_artifacts.path, title="-good-", review="")
    assert "Positive" in capsys.readouterr().out


def test_stream_score_reads_json_with_registry_bundle(
    spark, awkward, tmp_path, request_files
):
    paths = {
        "input": request_files,
        "output": tmp_path / "out",
        "progress": tmp_path / "progress",
    }
    run_job(
        spark, "stream-score", format="json", artifacts=awkward, bundle="prior", **paths
    )
    predictions_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(predictions_df, "bundle", "status") == [
        ("prior", "rejected"),
        ("prior", "scored"),
    ]


def test_ingests_and_evaluates_raw_records(spark, tmp_path, tiny_artifacts):
    texts = ["2,good,", "1,bad,", "label,title,review", "?"]
    raw_records = [
        {"record_id": n, "file_name": "a", "raw_text": text}
        for n, text in enumerate(texts)
    ]
    input_options = {
        "input": write_json_lines(tmp_path / "raw", raw_records),
        "format": "json",
    }
    run_job(spark, "ingest", output=tmp_path / "store", **input_options)
    assert (
        spark.read.parquet(str(tmp_path / "store/records/table=reviews")).count() == 2
    )
    paths = {"artifacts": tiny_artifacts.path, "output": tmp_path / "report"}
    metrics_df = run_job(spark, "evaluate-records", **paths, **input_options)
    assert set(rows(metrics_df, "n_malformed", "n_rows", "n_unknown")) == {(1, 3, 1)}


def test_merges_batch_into_term_counts(spark, tmp_path, review_file):
    options = {
        "input": review_file,
        "output": tmp_path / "counts",
        "delivery": 1,
        "vocab_size": 1,
    }
    vocabulary_df = run_job(spark, "merge-terms", **options)
    assert rows(vocabulary_df, "field", "term") == [
        ("review", "love"),
        ("title", "realli"),
    ]


def test_exports_imports_and_refreshes_bundle(spark, tmp_path, tiny_artifacts):
    exported_dir, imported_dir, refreshed_dir = (
        tmp_path / name for name in ("ml", "imported", "refreshed")
    )
    flipped_labels_file = tmp_path / "ironic.csv"
    flipped_labels_file.write_text("1,good,\n2,bad,\n" * 5)
    with pytest.raises(BundleError, match="differ in stop_words, stemmer"):
        run_job(
            spark, "export-models", artifacts=tiny_artifacts.path, output=exported_dir
        )
    run_job(
        spark,
        "export-models",
        artifacts=tiny_artifacts.path,
        output=exported_dir,
        own_rules=True,
    )
    run_job(spark, "import-models", input=exported_dir, artifacts=imported_dir)
    run_job(
        spark,
        "refresh-lr",
        input=flipped_labels_file,
        artifacts=imported_dir,
        output=refreshed_dir,
    )
    for artifacts_dir, expected_lr_index in [(imported_dir, 1), (refreshed_dir, 0)]:
        artifacts = ArtifactFolder(spark, str(artifacts_dir))
        assert artifacts.rules().stemmer == "extended"
        assert rows(score_pairs([("good", "")], artifacts), "nb_i", "lr_i") == [
            (1, expected_lr_index)
        ]


@pytest.mark.parametrize(
    ("job", "table", "written"),
    [
        ("rescore", "score_requests", "version=0"),
        ("stream-sessions", "score_requests", "version=0"),
        ("stream-hours", "score_requests", "version=0"),
        ("stream-evaluate", "test_reviews", "version=0"),
        ("stream-ingest", "csv_records", "records"),
        ("stream-nb", "train_reviews", "nb"),
    ],
)
def test_incremental_jobs_write_output_tables(
    spark, awkward, tmp_path, job, table, written
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward}/{table}.parquet", tmp_path / "inbox")
    candidate_options = {
        "artifacts": awkward,
        "bundle": "live",
        "progress": tmp_path / "progress",
    }
    options = {
        name: value
        for name, value in candidate_options.items()
        if f"--{name}" in JOBS[job].options
    }
    run_job(spark, job, input=tmp_path / "inbox", output=tmp_path / "out", **options)
    assert list((tmp_path / "out" / written).rglob("*.parquet"))
