"""Shared SQL builders for the DuckDB queries.

Most functions take relation names and return a SELECT over them. Review relations must have the
columns review_id, title and review, plus label where required.
"""

from __future__ import annotations

from collections.abc import Mapping

from tonemill.functions import porter

MODEL_NAMES = "['nb', 'lr', 'svm', 'ensemble']"
REPORT_NAMES = "['NaiveBayes', 'LogisticRegression', 'SVM', 'Ensemble']"

REQUESTS = "(SELECT DISTINCT *, request_id AS review_id FROM score_requests)"
COMPLETE_REQUESTS = f"(FROM {REQUESTS} WHERE title IS NOT NULL AND review IS NOT NULL)"


def tokens(text: str, pattern: str = "[a-z0-9_]+") -> str:
    """Return a SQL expression that lowercases and tokenises ``text``."""
    lowercased = f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"
    return f"regexp_extract_all({lowercased}, '{pattern}')"


def texts(reviews: str) -> str:
    """Return SQL that unpivots title and review into (review_id, field, text)."""
    return f"""
        SELECT review_id, unnest(['title', 'review']) AS field, unnest([title, review]) AS text
        FROM {reviews}"""


def _porter_measure_sql(suffix_len: int | str) -> str:
    return f"len(regexp_extract_all(left(shape, length(w) - {suffix_len}), 'vc'))"


def _short_syllable_sql(suffix_len: int, extended: bool) -> str:
    cv_pattern = f"left(shape, length(w) - {suffix_len})"
    stem = f"left(w, length(w) - {suffix_len})"
    ends_with_cvc = (
        f"{cv_pattern} LIKE '%cvc' AND right({stem}, 1) NOT IN ('w', 'x', 'y')"
    )
    return (
        f"({ends_with_cvc} OR {cv_pattern} = 'vc')"
        if extended
        else f"({ends_with_cvc})"
    )


def _replace_longest_suffix_sql(
    rules: Mapping[str, str], measure_threshold: int
) -> str:
    cases = []
    for suffix in sorted(rules, key=len, reverse=True):
        stem = f"left(w, length(w) - {len(suffix)})"
        condition = f"{_porter_measure_sql(len(suffix))} > {measure_threshold}"
        if suffix in porter.REQUIRED_STEM_ENDINGS:
            condition += (
                f" AND right({stem}, 1) IN {list(porter.REQUIRED_STEM_ENDINGS[suffix])}"
            )
        replacement = f"{stem} || '{rules[suffix]}'"
        cases.append(
            f"WHEN ends_with(w, '{suffix}') THEN if({condition}, {replacement}, w)"
        )
    return f"CASE {' '.join(cases)} ELSE w END"


def stems_sql(words: str, extended: bool = False) -> str:
    """Return SQL that applies the Porter stemmer, producing (token, stem).

    In each step, ``w`` is the current word and ``shape`` is its consonant/vowel pattern.
    """
    suffix_len = "if(w LIKE '%ed', 2, 3)"
    should_strip_suffix = f"""(w LIKE '%ed' OR w LIKE '%ing') AND w NOT LIKE '%eed'
        AND NOT ({extended} AND w LIKE '%ied')
            AND contains(left(shape, length(w) - {suffix_len}), 'v')"""
    should_replace_y = "shape LIKE '%_c_'" if extended else "shape LIKE '%v%_'"
    steps = [
        f"if({extended} AND w LIKE '_ies', left(w, 3), {_replace_longest_suffix_sql(porter.STEP_1A, -1)})",
        f"""CASE WHEN {should_strip_suffix} THEN left(w, length(w) - {suffix_len})
            WHEN w LIKE '%eed' AND {_porter_measure_sql(3)} > 0 THEN left(w, -1)
            WHEN {extended} AND w LIKE '%ied' THEN left(w, if(length(w) = 4, -1, -2)) ELSE w END""",
        f"""CASE WHEN NOT lost_ending THEN w
            WHEN right(w, 2) IN ('at', 'bl', 'iz') THEN w || 'e'
            WHEN w[-1] = w[-2] AND shape LIKE '%c' THEN if(w[-1] IN ('l', 's', 'z'), w, left(w, -1))
            WHEN {_porter_measure_sql(0)} = 1 AND {_short_syllable_sql(0, extended)} THEN w || 'e' ELSE w END""",
        f"if(w LIKE '%y' AND {should_replace_y}, left(w, -1) || 'i', w)",
        _replace_longest_suffix_sql({"alli": "al"}, 0) if extended else "w",
        _replace_longest_suffix_sql(
            porter.EXTENDED_STEP_2 if extended else porter.STEP_2, 0
        ),
        _replace_longest_suffix_sql(porter.STEP_3, 0),
        _replace_longest_suffix_sql(porter.STEP_4, 1),
        f"""if(w LIKE '%e' AND {_porter_measure_sql(1)} > if({_short_syllable_sql(1, extended)}, 1, 0),
            left(w, -1), w)""",
        f"if(w LIKE '%ll' AND {_porter_measure_sql(0)} > 1, left(w, -1), w)",
    ]
    cv_pattern = """list_reduce(string_split(w, ''), lambda so_far, letter: so_far ||
        if(contains('aeiou', letter) OR letter = 'y' AND so_far LIKE '%c', 'v', 'c'), '')"""
    ctes = [
        f"step_0 AS (SELECT DISTINCT token, token AS w, false AS lost_ending FROM {words})"
    ]
    ctes += [
        f"""step_{n + 1} AS MATERIALIZED (
            SELECT token, {step} AS w, {should_strip_suffix} AS lost_ending
            FROM (SELECT *, {cv_pattern} AS shape FROM step_{n}))"""
        for n, step in enumerate(steps)
    ]
    irregular_stem = f"MAP {porter.IRREGULAR_FORMS}[token]" if extended else "NULL"
    return f"""
        WITH {", ".join(ctes)}
        SELECT token, if(length(token) <= 2, token, coalesce({irregular_stem}, w)) AS stem
        FROM step_{len(steps)}"""


def words(reviews: str, drop_stop_words: bool = True) -> str:
    """Return SQL that tokenises reviews into (review_id, field, place, token)."""
    return f"""
        FROM (SELECT review_id, field, generate_subscripts(found, 1) AS place,
            unnest(found) AS token
              FROM (SELECT *, {tokens("text")} AS found FROM ({texts(reviews)})))
        WHERE NOT ({drop_stop_words} AND token IN (SELECT lower(word) FROM stop_words))"""


def terms(reviews: str, drop_stop_words: bool = True, stemmer: str = "porter") -> str:
    """Return SQL that tokenises and stems reviews into (review_id, field, place, term)."""
    return f"""
        WITH words AS MATERIALIZED ({words(reviews, drop_stop_words)})
        SELECT review_id, field, place, {"token" if stemmer == "none" else "stem"} AS term
        FROM words JOIN ({stems_sql("words", stemmer == "extended")}) USING (token)"""


def term_frequencies_sql(reviews: str, **preprocessing_options: bool | str) -> str:
    """Return SQL for term frequencies: (review_id, field, term, tf)."""
    terms_query = terms(reviews, **preprocessing_options)
    return f"SELECT review_id, field, term, count(*)::INT AS tf FROM ({terms_query}) GROUP BY ALL"


def vocabulary(
    counts: str, reviews: str, vocab_size: int = 30_000, min_docs: int = 2
) -> str:
    """Return SQL that fits a vocabulary and IDF weights for each field.

    Columns: field, term, term_count, doc_count, idx, feature, n_docs, idf.
    """
    return f"""
        SELECT *, (row_number() OVER (ORDER BY field DESC, idx) - 1)::INT AS feature,
            ln((n_docs + 1) / (doc_count + 1)) AS idf
        FROM (
            SELECT *, (SELECT count(*) FROM {reviews}) AS n_docs,
                (row_number() OVER (PARTITION BY field ORDER BY term_count DESC, term) - 1)::INT
                    AS idx
            FROM (SELECT field, term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count
                  FROM {counts} SEMI JOIN {reviews} USING (review_id) GROUP BY ALL)
            WHERE doc_count >= {min_docs})
        WHERE idx < {vocab_size}"""


def saved_vocabulary_sql(bundle: str) -> str:
    """Return SQL for a saved bundle's vocabulary: (field, term, idx, idf, feature)."""
    return f"""
        SELECT field, term, idx, idf,
            (row_number() OVER (ORDER BY field DESC, idx) - 1)::INT AS feature
        FROM saved_terms WHERE bundle = '{bundle}'"""


def saved_tfidf_sql(reviews: str, bundle: str = "live", stemmer: str = "porter") -> str:
    """Return SQL for TF-IDF using a saved vocabulary: (review_id, field, term, feature, tfidf)."""
    return f"""
        SELECT review_id, field, term, feature, tf * idf AS tfidf
        FROM ({term_frequencies_sql(reviews, stemmer=stemmer)})
        JOIN ({saved_vocabulary_sql(bundle)}) USING (field, term)"""


def saved_weights_sql(bundle: str = "live") -> str:
    """Return SQL for a saved bundle's weights: (model, class_idx, feature, weight)."""
    return f"""
        SELECT model, class_idx, generate_subscripts(weights, 1) - 1 AS feature,
            unnest(weights) AS weight
        FROM saved_models WHERE bundle = '{bundle}'"""


def saved_scores_sql(
    reviews: str, bundle: str = "live", stemmer: str = "porter"
) -> str:
    """Return SQL that scores reviews with a saved bundle: (review_id, model, class_idx, score)."""
    return f"""
        WITH sums AS (
            SELECT review_id, model, class_idx, sum(tfidf * weight) AS total
            FROM ({saved_tfidf_sql(reviews, bundle, stemmer)})
            JOIN ({saved_weights_sql(bundle)}) USING (feature)
            GROUP BY ALL),
        classes AS (
            SELECT list(struct_pack(model, class_idx, intercept))
            FROM saved_models WHERE bundle = '{bundle}')
        SELECT review_id, model, class_idx, intercept + coalesce(total, 0) AS score
        FROM (SELECT review_id, unnest((FROM classes), recursive := true) FROM {reviews})
        LEFT JOIN sums USING (review_id, model, class_idx)"""


def saved_margins_sql(reviews: str) -> str:
    """Return SQL for the live bundle's decision margins: (review_id, model, margin)."""
    return f"""
        SELECT review_id, model, sum(if(class_idx = 1, score, -score)) AS margin
        FROM ({saved_scores_sql(reviews)}) GROUP BY ALL"""


def saved_labels(bundle: str = "live") -> str:
    """Return a scalar subquery for a bundle's list of labels."""
    return f"(SELECT labels FROM saved_labels WHERE bundle = '{bundle}')"


def with_true_class_sql(reviews: str, bundle: str = "live") -> str:
    """Return a subquery that adds label_idx to reviews, using -1 for missing or unknown labels."""
    label_position = f"list_position({saved_labels(bundle)}, label::VARCHAR)"
    return f"(SELECT *, (coalesce({label_position}, 0) - 1)::INT AS label_idx FROM {reviews})"


def predictions_sql(reviews: str, bundle: str = "live", stemmer: str = "porter") -> str:
    """Return SQL that adds model and ensemble predictions to reviews.

    Added columns: nb_i, lr_i, svm_i, ensemble_pred, support, classes, answer, sentiment.
    """
    argmax_class = "first(class_idx ORDER BY score DESC, class_idx)"
    return f"""
        SELECT *, if(lr_i = svm_i, lr_i, nb_i) AS ensemble_pred,
            (4 - list_unique([nb_i, lr_i, svm_i]))::INT AS support,
            classes[ensemble_pred + 1] AS answer,
            if(answer = '2', 'Positive', 'Negative') AS sentiment
        FROM {reviews} JOIN (
            SELECT review_id, {saved_labels(bundle)} AS classes,
                {argmax_class} FILTER (model = 'nb') AS nb_i,
                {argmax_class} FILTER (model = 'lr') AS lr_i,
                {argmax_class} FILTER (model = 'svm') AS svm_i
            FROM ({saved_scores_sql(reviews, bundle, stemmer)}) GROUP BY review_id) USING (review_id)"""


def outcomes_sql(reviews: str, bundle: str = "live", names: str = MODEL_NAMES) -> str:
    """Return ``predictions_sql`` unpivoted by model, with label_idx and pred_idx per review."""
    return f"""
        SELECT *, unnest({names}) AS model, unnest([nb_i, lr_i, svm_i, ensemble_pred]) AS pred_idx
        FROM ({predictions_sql(with_true_class_sql(reviews, bundle), bundle)})"""


def weighted_metrics_sql(predictions: str, group_col: str) -> str:
    """Return SQL for support-weighted metrics per group, computed from label_idx and pred_idx."""
    return f"""
        WITH results AS MATERIALIZED (FROM {predictions}),
        predicted AS (SELECT {group_col} AS key, pred_idx, count(*) AS n FROM results GROUP BY ALL),
        classes AS (
            SELECT {group_col}, label_idx, count(*) AS n_true, count_if(label_idx = pred_idx) AS n_right
            FROM results GROUP BY ALL)
        SELECT {group_col}, sum(n_true)::BIGINT AS n_rows,
            sum(if(label_idx = -1, n_true, 0))::BIGINT AS n_unknown,
            sum(n_right) / sum(n_true) AS accuracy,
            sum(n_true * p) / sum(n_true) AS weighted_precision,
            sum(n_true * r) / sum(n_true) AS weighted_recall,
            sum(n_true * if(n_right = 0, 0, 2 * p * r / (p + r))) / sum(n_true) AS weighted_f1
        FROM (
            SELECT classes.*, coalesce(n_right / n, 0) AS p, n_right / n_true AS r
            FROM classes LEFT JOIN predicted
                ON key IS NOT DISTINCT FROM {group_col} AND pred_idx = label_idx)
        GROUP BY {group_col}"""


def naive_bayes(reviews: str, counts: str, features: str) -> str:
    """Return SQL that fits multinomial naive Bayes, with one row per label and feature.

    Adds label, n_rows, mass, log_prior and log_likelihood to the columns of ``features``.
    """
    return f"""
        WITH priors AS (
            SELECT label, count(*) AS n_rows,
                ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
            FROM {reviews} WHERE label IS NOT NULL GROUP BY label),
        occurrences AS (
            SELECT label, field, term, sum(tf) AS n
            FROM {counts} JOIN {reviews} USING (review_id) GROUP BY ALL)
        SELECT *, ln((mass + 1) / sum(mass + 1) OVER (PARTITION BY label)) AS log_likelihood
        FROM (
            SELECT * EXCLUDE (n), coalesce(n * idf, 0) AS mass
            FROM (SELECT *, unnest((SELECT list(priors) FROM priors), recursive := true)
                FROM {features})
            LEFT JOIN occurrences USING (label, field, term))"""


def naive_bayes_predictions_sql(model_query: str, reviews: str, counts: str) -> str:
    """Return SQL that scores reviews with a fitted naive Bayes model.

    Columns: review_id, predicted, score, probability, plus label_idx and pred_idx for metrics.
    """
    return f"""
        WITH fitted AS MATERIALIZED ({model_query}),
        priors AS (SELECT DISTINCT label AS class, log_prior FROM fitted),
        sums AS (
            SELECT review_id, label AS class, sum(tf * idf * log_likelihood) AS total
            FROM {counts} JOIN fitted USING (field, term) GROUP BY ALL),
        scores AS (
            SELECT review_id, label, class, log_prior + coalesce(total, 0) AS class_score
            FROM (SELECT review_id, label,
                unnest((SELECT list(priors) FROM priors), recursive := true)
                  FROM {reviews})
            LEFT JOIN sums USING (review_id, class))
        SELECT review_id, first(class ORDER BY class_score DESC, class) AS predicted,
            max(class_score) AS score, 1 / sum(exp(class_score - highest)) AS probability,
            coalesce(max(class) FILTER (class::VARCHAR = label::VARCHAR), -1) AS label_idx,
            predicted AS pred_idx
        FROM (SELECT *, max(class_score) OVER (PARTITION BY review_id) AS highest FROM scores)
        GROUP BY review_id"""


# CTEs for the training reviews' term frequencies and the vocabularies fitted on them.
VOCABULARY_CTES = f"""
    counts AS MATERIALIZED ({term_frequencies_sql("train_reviews")}),
    vocabulary AS MATERIALIZED ({vocabulary("counts", "train_reviews")})"""


def label_index(reviews: str) -> str:
    """Return SQL that indexes labels by descending frequency: (label, label_idx, n_rows)."""
    return f"""
        SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::INT
            AS label_idx,
            count(*) AS n_rows
        FROM {reviews} WHERE label IS NOT NULL GROUP BY label"""
