"""Tests for persisted tables and bundles: reruns, crash recovery and input without IDs."""

import json
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.support import RULES, make_reviews_df, rows, make_tiny_bundle
from tests.test_training import NB_ONLY_RECIPE, LABELLED_REVIEWS
from tests.test_updates import submit
from tonemill import runtime
from tonemill.bundle import Bundle, FeatureSpace, LinearModel
from tonemill.cli import run_job
from tonemill.errors import TooLargeError, UsageError
from tonemill.operators import training_set
from tonemill.operators.explanations import get_top_contributions
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.plans import refresh
from tonemill.plans.ingestion import RecordStore
from tonemill.plans.release import Deployment
from tonemill.plans.scoring import answers, score_pairs
from tonemill.plans.training import train
from tonemill.runtime import scratch_folder, create_small_dataframe
from tonemill.sources.artifacts import SCHEMAS, ArtifactFolder
from tonemill.sources.files import SharedPath
from tonemill.streaming import requests
from tonemill.streaming.inbox import FileStreamSource

THREE_NB_RECIPE = replace(
    NB_ONLY_RECIPE, candidates=dict.fromkeys(("nb", "lr", "svm"), [NaiveBayes()])
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def vector_folders(monkeypatch):
    """Record this test's vector scratch folders, as other applications may share the parent."""
    created_folders = []

    def create_and_record_folder(spark, purpose):
        created_folders.append(scratch_folder(spark, purpose))
        return created_folders[-1]

    monkeypatch.setattr(training_set, "scratch_folder", create_and_record_folder)
    return created_folders


@pytest.fixture
def crash_at(monkeypatch):
    """Simulate a single crash just before the given artifact's _stamp.json is written."""
    original_write_json = SharedPath.write_json
    crash_points = []

    def write_or_crash(path, value):
        if crash_points and path.absolute().endswith(f"{crash_points[0]}/_stamp.json"):
            raise SimulatedCrash(crash_points.pop())
        original_write_json(path, value)

    monkeypatch.setattr(SharedPath, "write_json", write_or_crash)
    return crash_points.append


def write_json_input(path, records):
    path.mkdir()
    (path / "part.json").write_text("\n".join(map(json.dumps, records)))
    return {"input": path, "format": "json"}


def make_requests_df(spark, *titles):
    records = [(n, title, "") for n, title in enumerate(titles)]
    return create_small_dataframe(
        spark, records, "request_id bigint, title string, review string"
    )


def make_swapped_label_bundle():
    return replace(make_tiny_bundle(), labels=("2", "1"))


def test_requests_without_ids_are_all_scored(spark, tmp_path, tiny_artifacts):
    options = write_json_input(tmp_path / "in", [{"title": "good", "review": ""}] * 100)
    options |= {"artifacts": tiny_artifacts.path}
    assert run_job(spark, "score", output=tmp_path / "batch", **options).count() == 100
    run_job(
        spark,
        "stream-score",
        output=tmp_path / "stream",
        progress=tmp_path / "p",
        **options,
    )
    assert (
        requests.read_scored_responses(spark, str(tmp_path / "stream")).count() == 100
    )


def test_csv_requests_are_scored_or_quarantined(spark, tmp_path, tiny_artifacts):
    (tmp_path / "in.csv").write_text('good,\ngood,\n"two\nlines",bad\n"open,\n')
    options = {
        "input": tmp_path / "in.csv",
        "format": "csv",
        "artifacts": tiny_artifacts.path,
    }
    actual = rows(
        run_job(spark, "score", output=tmp_path, **options), "title", "sentiment"
    )
    assert actual == [("good", "Positive")] * 2 + [("two\nlines", "Negative")]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "line_no") == [(5,)]


def test_merge_jobs_report_missing_id_column(spark, tmp_path, tiny_artifacts):
    options = write_json_input(
        tmp_path / "in", [{"title": "", "review": "", "raw_text": "1,a,b"}] * 100
    )
    with pytest.raises(Exception, match="lacks the column request_id"):
        run_job(
            spark,
            "rescore",
            artifacts=tiny_artifacts.path,
            output=tmp_path / "a",
            **options,
        )
    with pytest.raises(Exception, match="lacks the column record_id"):
        run_job(spark, "ingest", output=tmp_path / "b", **options)


@pytest.mark.parametrize(
    "jobs",
    [("ingest", "stream-ingest"), ("stream-ingest",) * 2, ("stream-ingest", "ingest")],
)
def test_record_store_rejects_conflicting_writer(spark, tmp_path, jobs):
    records = [
        {"record_id": n, "file_name": "a", "raw_text": "1,a,b"} for n in range(5)
    ]
    options = write_json_input(tmp_path / "in", records) | {
        "output": tmp_path / "store"
    }
    checkpoints = [
        tmp_path / f"p{n}" if "stream" in job else None for n, job in enumerate(jobs)
    ]
    run_job(spark, jobs[0], progress=checkpoints[0], **options)
    with pytest.raises(UsageError, match="stream"):
        run_job(spark, jobs[1], progress=checkpoints[1], **options)
    assert RecordStore(spark, str(tmp_path / "store")).reviews().count() == 5


def test_overwritten_bundle_triggers_rescoring(spark, tmp_path):
    folder = ArtifactFolder(spark, str(tmp_path / "model"))
    table = refresh.get_results_table(spark, str(tmp_path / "answers"))
    for bundle in (make_tiny_bundle(), make_swapped_label_bundle()):
        folder.save(bundle)
        refresh.rescore(make_requests_df(spark, "good"), folder, table)
    assert rows(table.read(), "outcome", "sentiment") == [("updated", "Negative")]


def test_stream_with_new_checkpoint_overwrites_older_rows(
    spark, tmp_path, tiny_artifacts
):
    output = str(tmp_path / "sessions")
    for run, titles in enumerate((["bad", "bad", "bad"], ["good"])):
        source = FileStreamSource(
            spark, f"{tmp_path}/in{run}", f"{tmp_path}/p{run}", max_files_per_batch=1
        )
        for day, title in enumerate(titles, 1 + 9 * run):
            submit(source, (day, title, day))
        requests.start_latest_by_session(
            source, tiny_artifacts, output
        ).awaitTermination()
    assert rows(requests.open_session_table(spark, output).read(), "sentiment") == [
        ("Positive",)
    ]


def test_failed_retraining_preserves_old_bundle_and_is_resumable(
    spark, tmp_path, crash_at
):
    folder = ArtifactFolder(spark, str(tmp_path))
    reviews = make_reviews_df(spark, LABELLED_REVIEWS)
    folder.save(make_tiny_bundle())
    crash_at("draft/lr")
    with pytest.raises(SimulatedCrash):
        train(reviews, folder, THREE_NB_RECIPE)
    assert folder.load().digest() == make_tiny_bundle().digest()

    train(reviews, folder, THREE_NB_RECIPE, resume=True)
    assert folder.load().labels == ("2", "1")
    assert [folder.stamp_of(name).run for name in SCHEMAS] == [1] * 7 + [2, 2]


def test_crash_during_draft_commit_preserves_new_bundle(spark, tmp_path, crash_at):
    folder = ArtifactFolder(spark, str(tmp_path / "model"))
    folder.save(make_tiny_bundle())
    crash_at("model/labels")
    with pytest.raises(SimulatedCrash):
        folder.save(make_swapped_label_bundle())
    assert folder.load().digest() == make_swapped_label_bundle().digest()
    crash_at("draft/nb")
    with pytest.raises(SimulatedCrash):
        folder.save(make_tiny_bundle())
    assert folder.load().digest() == make_swapped_label_bundle().digest()


def test_failed_training_waits_for_running_fits(
    spark, tmp_path, crash_at, vector_folders
):
    row_counts = []

    class SlowBayes(NaiveBayes):
        def fit(self, data, *folds):
            time.sleep(3)
            row_counts.append(data.stored_vectors().count())
            return super().fit(data, *folds)

    recipe = replace(
        THREE_NB_RECIPE, candidates=THREE_NB_RECIPE.candidates | {"svm": [SlowBayes()]}
    )
    crash_at("lr")
    with pytest.raises(SimulatedCrash) as exc_info:
        train(
            make_reviews_df(spark, LABELLED_REVIEWS),
            ArtifactFolder(spark, str(tmp_path)),
            recipe,
        )
    assert exc_info.match("lr") and len(row_counts) == 1
    assert [SharedPath(spark, path).exists() for path in vector_folders] == [False]


def test_training_saves_artifacts_in_order_and_removes_vectors_and_stale_trials(
    spark, tmp_path, vector_folders
):
    folder = ArtifactFolder(spark, str(tmp_path))
    reviews = make_reviews_df(spark, LABELLED_REVIEWS)
    train(reviews, folder, replace(THREE_NB_RECIPE, n_folds=2))
    mtimes = [(tmp_path / name / "_stamp.json").stat().st_mtime_ns for name in SCHEMAS]
    assert mtimes == sorted(mtimes)
    assert spark.read.parquet(str(tmp_path / "reports/search")).count() == 6
    train(reviews, folder, THREE_NB_RECIPE)
    assert spark.read.parquet(str(tmp_path / "reports/search")).isEmpty()
    assert [SharedPath(spark, path).exists() for path in vector_folders] == [
        False,
        False,
    ]
    assert not list(tmp_path.glob("draft/*/*.parquet"))


def test_deployment_promotes_only_better_bundles(spark, tmp_path, tiny_artifacts):
    worse = ArtifactFolder(spark, str(tmp_path / "worse"))
    deployment = Deployment(
        spark, str(tmp_path / "service"), make_requests_df(spark, "good")
    )
    reviews = make_reviews_df(spark, [("2", "good", ""), ("1", "bad", "")], "string")
    assert deployment.offer(worse, reviews) == ("broken", None)
    worse.save(make_swapped_label_bundle())
    decisions = [
        deployment.offer(folder, reviews) for folder in (worse, tiny_artifacts, worse)
    ]
    assert decisions == [("promoted", 0.0), ("promoted", 1.0), ("not_better", 0.0)]
    assert deployment.served()[0] == tiny_artifacts.name
    assert rows(deployment.answers.read(), "outcome", "sentiment") == [
        ("updated", "Positive")
    ]


def test_score_ties_can_resolve_to_smaller_label(spark, tmp_path):
    folder = ArtifactFolder(spark, str(tmp_path))
    train(
        make_reviews_df(spark, [(2, "good", ""), (10, "bad", "")] * 2),
        folder,
        THREE_NB_RECIPE,
    )
    assert rows(answers(make_requests_df(spark, ""), folder), "label") == [("10",)]
    assert rows(
        answers(make_requests_df(spark, ""), folder, ties_to_smaller_label=True),
        "label",
    ) == [("2",)]


def test_bundle_is_limited_by_byte_size_not_feature_count(spark, tmp_path, monkeypatch):
    terms = pa.array([*(f"x{n}" for n in range(149_999)), "good"])
    weights = np.zeros((2, 300_000))
    weights[1, 149_999] = 1
    space = FeatureSpace(RULES, {"title": terms, "review": terms}, np.ones(300_000))
    models = dict.fromkeys(("nb", "lr", "svm"), LinearModel(np.zeros(2), weights))
    bundle = Bundle(space, ("1", "2"), models)
    folder = ArtifactFolder(spark, str(tmp_path / "wide"))
    folder.save(bundle)
    assert folder.load().digest() == bundle.digest()
    assert rows(score_pairs([("good", "")], folder), "sentiment") == [("Positive",)]
    contributions = get_top_contributions(
        make_requests_df(spark, "good"), "request_id", folder.load()
    )
    assert rows(contributions, "term", "contribution") == [("good", 1.0)]

    source = FileStreamSource(spark, str(tmp_path / "in"), str(tmp_path / "progress"))
    submit(source, (1, "good", 1))
    requests.start_scoring(source, folder, str(tmp_path / "out")).awaitTermination()
    responses = requests.read_scored_responses(spark, str(tmp_path / "out"))
    assert rows(responses, "sentiment") == [("Positive",)]

    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 10_000_000)
    with pytest.raises(TooLargeError, match="bytes"):
        folder.load()
