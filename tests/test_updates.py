"""Tests for streaming jobs and merges under restarts, replayed batches and duplicate input."""

from datetime import datetime

import pytest

from tests.support import RULES, make_reviews_df, rows, make_tiny_bundle
from tonemill.errors import BundleError
from tonemill.plans import refresh
from tonemill.queries.inputs import get_registry_bundle, table
from tonemill.runtime import create_small_dataframe
from tonemill.settings import FeatureSettings
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.tables import REQUESTS_SCHEMA
from tonemill.streaming import requests, reviews
from tonemill.streaming.inbox import FileStreamSource


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(spark, str(tmp_path / "inbox"), str(tmp_path / "progress"))


def append_stream_input(source, df):
    df.coalesce(1).write.parquet(source.path, mode="append")


def submit(source, *request_specs):
    """Append one session's requests to the source, given as (request_id, title, submission day)."""
    received_at = datetime(2025, 2, 1)
    records = [
        (request_id, title, "", 1, 1, datetime(2025, 1, day), received_at)
        for request_id, title, day in request_specs
    ]
    append_stream_input(
        source, create_small_dataframe(source.spark, records, REQUESTS_SCHEMA)
    )


def remove_checkpoint_commit(tmp_path, batch_id):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "progress" / "commits" / name).unlink(missing_ok=True)


def test_scoring_output_is_exactly_once_after_crash(
    spark, tmp_path, inbox, tiny_artifacts
):
    output = str(tmp_path / "answers")
    submit(inbox, (1, "good", 9), (2, None, 9), *[(3, "bad", 9)] * 50)
    requests.start_scoring(inbox, tiny_artifacts, output).awaitTermination()
    remove_checkpoint_commit(tmp_path, 0)
    submit(inbox, (1, "good", 9), (2, None, 9), (4, "good", 1))
    requests.start_scoring(inbox, tiny_artifacts, output).awaitTermination()
    assert rows(spark.read.parquet(output), "request_id", "status", "sentiment") == [
        (1, "scored", "Positive"),
        (2, "rejected", None),
        (3, "scored", "Negative"),
        (4, "scored", "Positive"),
    ]


def test_late_request_does_not_overwrite_newer_request(
    spark, tmp_path, inbox, tiny_artifacts
):
    output = str(tmp_path / "sessions")
    submit(inbox, (1, "bad", 3), (2, "good", 5))
    requests.start_latest_by_session(inbox, tiny_artifacts, output).awaitTermination()
    remove_checkpoint_commit(tmp_path, 0)
    submit(inbox, (3, "bad", 4))
    requests.start_latest_by_session(inbox, tiny_artifacts, output).awaitTermination()
    latest = requests.open_session_table(spark, output).read()
    assert rows(latest) == [(1, 2, datetime(2025, 1, 5), "Positive")]


def test_streaming_model_is_loadable_after_each_batch(spark, tmp_path, inbox):
    space = make_tiny_bundle().space
    folder = ArtifactFolder(spark, str(tmp_path / "model"))
    append_stream_input(
        inbox, make_reviews_df(spark, [(2, "good good", ""), (None, "bad", "")])
    )
    reviews.start_naive_bayes(inbox, space, folder).awaitTermination()
    assert folder.load(["nb"]).labels == ("2",)
    remove_checkpoint_commit(tmp_path, 0)
    append_stream_input(
        inbox, make_reviews_df(spark, [(1, "", "bad"), (2, "good", "")])
    )
    reviews.start_naive_bayes(inbox, space, folder).awaitTermination()
    assert folder.load(["nb"]).labels == ("1", "2")
    state_df = reviews.read_naive_bayes_state(folder).where("mass > 0")
    assert rows(state_df, "label", "feature", "n_rows", "mass") == [
        (1, 3, 1, 1.0),
        (2, 0, 2, 3.0),
    ]


def test_stream_does_not_start_with_incomplete_bundle(
    spark, sample_tables, tmp_path, inbox
):
    with pytest.raises(BundleError, match="not whole"):
        requests.start_scoring(
            inbox,
            get_registry_bundle(spark, sample_tables, "aborted"),
            str(tmp_path / "out"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]


def test_rescore_is_idempotent(spark, awkward, tmp_path):
    requests_df = table(spark, awkward, "score_requests")
    results_table = refresh.get_results_table(spark, str(tmp_path))
    initial_df = requests_df.where("request_id < 100")
    refresh.overwrite_results(
        initial_df, get_registry_bundle(spark, awkward, "prior"), results_table
    )
    snapshots = []
    for _ in range(2):
        refresh.rescore(
            requests_df.where("request_id >= 50"),
            get_registry_bundle(spark, awkward),
            results_table,
        )
        snapshots.append(rows(results_table.read()))
    assert snapshots[0] == snapshots[1]
    assert {outcome for _, outcome, *_ in snapshots[0]} == {
        "kept",
        "updated",
        "inserted",
    }


def test_term_counts_track_merged_deliveries_across_runs(spark, tmp_path):
    def open_term_counts():
        return refresh.TermCounts(spark, str(tmp_path), FeatureSettings(RULES))

    assert open_term_counts().merge(
        5, make_reviews_df(spark, [(1, "once twice", None)])
    )
    assert not open_term_counts().merge(
        5, make_reviews_df(spark, [(1, "once twice", None)])
    )
    assert open_term_counts().merge(
        3, make_reviews_df(spark, [(1, "twice", ""), (None, "", "")])
    )
    vocabulary = open_term_counts().refresh_vocabulary()
    assert rows(vocabulary, "term", "doc_count", "n_docs", "first_delivery") == [
        ("twice", 2, 3, 3)
    ]
