"""Tests for scoring against a weight table. All reviews and weights are synthetic."""

import pytest

from tests.support import RULES, make_reviews_df, rows
from tonemill.errors import BundleError
from tonemill.operators.scoring import score_with_weight_table
from tonemill.runtime import create_small_dataframe
from tonemill.sources.tables import SCHEMAS, Tables
from tonemill.sources.wide_bundle import WideBundle


@pytest.mark.parametrize("max_broadcast", [1, 4, 1_000])
def test_scores_are_independent_of_broadcast_limit(spark, max_broadcast):
    weight_rows = [
        ("review", "good", 2.0, [0.0, 1.0]),
        ("review", "bad", 1.0, [3.0, 0.0]),
        ("title", "unused", 1.0, [9.0, 9.0]),
    ]
    weights = create_small_dataframe(
        spark, weight_rows, "field string, term string, idf double, lr array<double>"
    )
    review_rows = [
        (1, "good", "bad bad good"),
        (1, None, None),
        *[(2, "", "good")] * 20,
    ]
    reviews = make_reviews_df(spark, review_rows)
    intercepts = {"lr": [0.5, 0.0]}
    scored_df = score_with_weight_table(
        reviews, weights, intercepts, RULES, max_broadcast
    )
    expected = [[6.5, 2.0], [0.5, 0.0], *[[0.5, 2.0]] * 20]
    assert rows(scored_df, "review_id", "scores.lr") == list(enumerate(expected))


def test_missing_class_error_includes_model_name(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    class_rows = [
        (model, idx, str(idx), 0.0) for model in ("nb", "lr", "svm") for idx in (0, 1)
    ]
    models = create_small_dataframe(spark, class_rows[:-1], SCHEMAS["wide_models"])
    models.write.parquet(tables.path("wide_models"))
    with pytest.raises(BundleError, match="model svm"):
        WideBundle.read(tables)
