import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm import queries
from tonemill.llm.language import (
    LanguageModel,
    codewords,
    fit_languages,
    identify_language,
)
from tonemill.llm.learning import Examples, SampleLimit, sample_examples
from tonemill.llm.quality import (
    AttentionNetwork,
    PassageBags,
    QualityModel,
    QualitySettings,
    fit_quality,
    score_quality,
)
from tonemill.llm.subwords import NgramHasher
from tonemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tonemill.runtime import create_small_dataframe

# Synthetic test data: two toxic words, a spam passage, and syllables for seven languages.
TOXIC_WORDS = ("zorgwhack", "fyxquapple")
SPAM = "$$$ WIN!!! " * 40
LANGUAGES = {
    "aa": "ba de ki lo",
    "bb": "sch ung ei ach",
    "cc": "é eau qu oi",
    "dd": "ción ñ os ue",
    "ee": "да не ко ли",
    "ff": "の は に を",
    "gg": "th wh ing ed",
}


def examples(pairs):
    texts, labels = zip(*pairs)
    return Examples(pa.array(texts), np.array(labels))


def surround_with_random_text(rng, text, max_words):
    return f"{random_text(rng, rng.randint(1, max_words))} {text} {random_text(rng, rng.randint(1, max_words))}"


@pytest.fixture(scope="module")
def quality():
    rng = random.Random(0)
    pairs = [
        (surround_with_random_text(rng, "" if k % 2 else SPAM, 200), k % 2)
        for k in range(200)
    ]
    return QualityModel.fit(examples(pairs), QualitySettings(steps=400))


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(0)
    clean_pairs = [(random_text(rng, rng.randint(2, 300)), 0) for _ in range(200)]
    return ToxicityModel.fit(
        examples(
            clean_pairs
            + [(surround_with_random_text(rng, w, 150), 1) for w in TOXIC_WORDS * 50]
        )
    )


@pytest.fixture(scope="module")
def language():
    rng = random.Random(0)
    pairs = [
        (random_text(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(5)
    ]
    return LanguageModel.fit(examples(pairs))


@pytest.mark.parametrize(
    "query, source, truth, prediction",
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.toxicity_scores, "labels", "toxic", "predicted"),
        (queries.languages, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_recall_and_accuracy_meet_thresholds(
    spark, sample_tables, query, source, truth, prediction
):
    scored = query(spark, sample_tables).toArrow()
    assert scored.num_rows == queries.table(spark, sample_tables, "documents").count()
    labels_df = queries.table(spark, sample_tables, source).select("doc_id", truth)
    held_out_df = (
        spark.createDataFrame(scored).where("held_out").join(labels_df, "doc_id")
    )
    recall_df = held_out_df.groupBy(truth).agg(
        avg((col(truth) == col(prediction)).cast("int"))
    )
    assert min(recall for _, recall in recall_df.collect()) >= 0.8
    assert (
        held_out_df.where(col(truth) != col(prediction)).count()
        <= 0.03 * held_out_df.count()
    )


@pytest.mark.parametrize(
    "name, fit, apply, score, untrained",
    [
        ("quality", fit_quality, score_quality, "quality", 0.5),
        ("toxicity", fit_toxicity, score_toxicity, "toxicity", 0.047),
        (
            "language",
            lambda docs, _: fit_languages(docs),
            identify_language,
            "confidence",
            0,
        ),
    ],
)
def test_edge_case_rows_get_valid_scores(
    spark, request, name, fit, apply, score, untrained
):
    model = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 200_000)]
    df = with_conflicting_columns(
        documents(spark, texts * 2), f"{score} attention ambiguous place label"
    )
    scores = {
        doc_id: row[score]
        for doc_id, row in collect_by_id(apply(df, model).drop("text")).items()
    }
    assert all(0 <= scores[k] == scores[k + len(texts)] <= 1 for k in range(len(texts)))
    assert scores[0] == scores[1]
    assert apply(df.limit(0), model).collect() == []
    assert "Exchange" not in get_executed_plan(
        apply(spark.range(3).withColumn("text", lit("a")), model)
    )

    null_label = lit(None).cast("int")
    unlabelled_df = df.withColumns(
        dict.fromkeys(("quality", "toxic", "lang"), null_label)
    )
    default_scores = (
        apply(df, fit(unlabelled_df, unlabelled_df)).select(score).distinct().collect()
    )
    assert [value for (value,) in default_scores] == [
        pytest.approx(untrained, abs=0.001)
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = [None, *["copy"] * 300, *(f"text {k}" for k in range(700))]
    label_rows = [(k, int(k % 50 == 0)) for k in range(1_001)] + [
        (None, 1),
        (5, None),
        (0, 1),
    ]
    docs_df = documents(spark, texts)
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, y int")
    sample = sample_examples(docs_df, labels_df, "y", SampleLimit(100, 10_000))
    assert len(sample.labels) <= 100 and sample.labels.sum() == 16
    assert (
        sample.texts.to_pylist().count("copy") == 2 and "" in sample.texts.to_pylist()
    )
    small_sample = sample_examples(
        docs_df.coalesce(1), labels_df.repartition(5), "y", SampleLimit(100, 80)
    )
    assert 70 < sum(map(len, small_sample.texts.to_pylist())) <= 80
    assert small_sample.texts == sample.texts[: len(small_sample.texts)]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = AttentionNetwork.untrained(
        5, QualitySettings(hidden_units=4, attention_units=3), rng
    )
    network = AttentionNetwork(
        *(rng.normal(size=param.shape) for param in initial_network)
    )
    bags = PassageBags(rng.random((9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(abs(1 - labels - network.forward(bags).scores)).mean()

    for weights, gradient in zip(network, network.gradients(bags, labels)):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=weights.shape)
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_attention_detects_spam_passage_at_end_of_long_text(quality):
    clean_text = random_text(random.Random(3), 1_500)
    clean_result, spam_result = quality.judge_quality(
        pa.array([clean_text, f"{clean_text} {SPAM}"])
    ).to_pylist()
    assert clean_result["quality"] > 0.9 and spam_result["quality"] < 0.1
    assert (
        sum(spam_result["attention"]) == pytest.approx(1)
        and sum(spam_result["attention"][-2:]) > 0.5
    )


def test_detects_toxicity_in_unseen_misspellings_and_at_end_of_long_text(toxicity):
    rng = random.Random(4)
    long_text = random_text(rng, 50_000)
    misspelt = [
        surround_with_random_text(rng, word, 20)
        for word in ("zorgwack", "ZORRGWHACK!", "fyxquaple")
    ]
    assert (
        toxicity.scores(pa.array([*misspelt, f"{long_text} zorgwhack"])) > 0.5
    ).all()
    assert (
        toxicity.scores(pa.array([long_text, random_text(rng, 3), "", None])) < 0.5
    ).all()


def test_ambiguous_stem_is_toxic_when_repeated_but_not_once_in_short_text():
    rng = random.Random(6)

    def make_text(n_words, n_ambiguous):
        # Synthetic stem that also appears in clean texts, but at most once per text.
        return " ".join(
            [
                random_text(rng, n_words),
                *(f"grux{random_text(rng, 1)}" for _ in range(n_ambiguous)),
            ]
        )

    clean_pairs = [(make_text(100, k % 8 == 0), 0) for k in range(400)]
    model = ToxicityModel.fit(
        examples(clean_pairs + [(make_text(100, 8), 1) for _ in range(60)])
    )
    assert (model.scores(pa.array([make_text(100, 8) for _ in range(20)])) > 0.5).all()
    assert (model.scores(pa.array([make_text(5, 1) for _ in range(20)])) < 0.5).all()


def test_subword_hashes_are_independent_of_adjacent_words():
    hasher = NgramHasher(shortest=3, longest=5, bucket_bits=20)
    words = pa.array(["a", "İstanbul", "ẞ", "日本語", "x" * 40], pa.large_string())
    batched = hasher.apply(words)
    per_word_buckets = [
        hasher.apply(words[k : k + 1]).buckets for k in range(len(words))
    ]
    assert (
        batched.counts.tolist()
        == list(map(len, per_word_buckets))
        == [1, 21, 1, 6, 117]
    )
    assert (batched.buckets == np.concatenate(per_word_buckets)).all()


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(n_languages):
    code = codewords(n_languages)
    assert (code @ code.T)[~np.eye(n_languages, dtype=bool)].max() <= 0


def test_decoding_corrects_any_single_bit_error(language):
    for flip_mask in 1 - 2 * np.eye(language.code.shape[1]):
        assert language.losses(4 * language.code * flip_mask).argmin(
            axis=1
        ).tolist() == list(range(7))


def test_identifies_languages_and_flags_ambiguous_text(language):
    texts = [
        random_text(random.Random(5), 12, syllables) for syllables in LANGUAGES.values()
    ]
    predictions = language.identify(
        pa.array([*texts, "ω", "12 + 3 🙂", None])
    ).to_pylist()
    assert [row["language"] for row in predictions[:7]] == list(LANGUAGES)
    assert [row["ambiguous"] for row in predictions] == [False] * 7 + [True] * 3
    assert [row["language"] == "und" for row in predictions[7:]] == [False, True, True]
