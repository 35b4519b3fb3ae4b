"""Small standard tables covering edge cases. All text, including malformed records, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEST_STOP_WORDS = ["the", "a", "and", "not", "it", "s", "t", "isn't", "do", "WAS"]

_NEUTRAL_WORDS = (
    "charger cable boxes kettle Blenders delivery colour 42 usb_c doing was the and it"
).split()
_WORDS_BY_RATING = {
    1: "awful broken useless refunded".split(),
    2: "flimsy disappointing noisy".split(),
    3: "average acceptable plain".split(),
    4: "nicely solid pleasing".split(),
    5: "superb loved excellent ponies".split(),
}
_SAVED_TERMS = (
    "aw broken useless refund flimsi disappoint noisi averag accept plain nice solid pleas superb"
    " love excel poni charger cabl box 42 do caf retir"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    "  \t ",
    "?!...",
    "NULL",
    "the and it",
    "007",
    "Café, it's A_1 — isn't\N{NO-BREAK SPACE}it?",
    "İstanbul 5\N{KELVIN SIGN} straße ﬁne ほね жёлтый 😀 e\N{COMBINING ACUTE ACCENT}",
    'he said ""superb"", then "awful"\\',
    "one\r\ntwo\nthree\rfour\n",
    " padded ",
    "x" * 300,
    "awful broken " * 3000,
    "superb LOVED " * 3000,
]

CSV_RECORDS = [
    None,
    "",
    ",,",
    "1,two fields",
    "1,one,too,many",
    '1,"unclosed,solid',
    '2,"un"doubled",solid',
    '2,stray " quote,solid',
    '2,"solid" ,space after the quote',
    "2,plain,closing line break\n",
    "label,title,review",
    '"1.0",decimal,awful',
    " 1,padded,awful",
    "-1,signed,awful",
    "1234567890,ten digits,awful",
    '"1\n",line break in the label,awful',
    "002,123,solid",
    '"2","","ends in a backslash \\"',
    '"1","""","two\r\nlines, and ""quotes"""',
    '2,long,"' + 'solid "" ' * 5000 + '"',
]

JSON_RECORDS = [
    None,
    "",
    "null",
    "7",
    "{}",
    '[{"label": 1}]',
    '{"label": 1, "title": "cut',
    '{"label": 1,}',
    '{"label": 1} and more',
    '{"label": 1}, {"label": 2}',
    '{"label": 1}], "items": [{}, {"label": 2}',
    "{'label': 1}",
    '{"label": NaN}',
    '{"label": 01}',
    '{"label": 1, "title": "bad \\q}',
    '{"label": 1, "extra": "raw\ttab"}',
    '{"label": 1.5, "title": 123, "review": null}',
    '{"label": true, "title": [1, "a"], "review": {"a": null}}',
    '{"label": "02", "Title": "other case", "extra": {"title": "inner"}}',
    '{"label": 1234567890, "title": "ten digits"}',
    ' {"review": "caf\\u00e9 \\ud83d\\ude00\\n", "title": "", "label": 2} ',
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_TEXT_COLUMN_TYPES = {"title": pa.string(), "review": pa.string()}


def write(output_dir: Path) -> None:
    """Write all standard tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    polarity = (
        [(1, (1, 2))] * 45
        + [(2, (4, 5))] * 70
        + [(10, (3,))] * 5
        + [(None, (1, 5))] * 6
    )
    invalid_labels = [
        (label, (1, 5)) for label in ("", " 1", "01", "2.0", "3", "positive")
    ]
    stars = [(n, (n,)) for n in _WORDS_BY_RATING for _ in range(18)] + [
        (None, (3,))
    ] * 3
    string_labels = [
        (label and str(label), ratings) for label, ratings in polarity[::2]
    ]
    valid_rows = [
        (label, _random_text(rng, ratings, 2), _random_text(rng, ratings, 9))
        for label, ratings in polarity[:115:3]
    ]
    valid_json = [
        json.dumps(dict(zip(("label", "title", "review"), row))) for row in valid_rows
    ]
    tables = {
        "train_reviews": _reviews(rng, polarity, pa.int32()),
        "test_reviews": _reviews(rng, string_labels + invalid_labels, pa.string()),
        "star_reviews": _reviews(rng, stars, pa.int32()),
        "score_requests": _make_requests_table(rng),
        "csv_records": _make_records_table(
            rng, CSV_RECORDS + ['{},"{}","{}"'.format(*row) for row in valid_rows]
        ),
        "json_records": _make_records_table(rng, JSON_RECORDS + valid_json),
        "stop_words": pa.table({"word": TEST_STOP_WORDS}),
        **_make_registry_tables(rng),
        **_make_wide_bundle_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(rng: random.Random, rows: list[tuple], **types: pa.DataType) -> pa.Table:
    shuffled = rng.sample(rows, len(rows))
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in shuffled], pa.schema(types)
    )


def _random_text(rng: random.Random, ratings: tuple[int, ...], max_words: int) -> str:
    rating_words = [word for rating in ratings for word in _WORDS_BY_RATING[rating]]
    noise_words = [word for words in _WORDS_BY_RATING.values() for word in words]
    return " ".join(
        rng.choices(
            rating_words * 5 + noise_words + _NEUTRAL_WORDS, k=rng.randint(1, max_words)
        )
    )


def _fields(
    rng: random.Random, ratings: tuple[int, ...], row_idx: int
) -> tuple[str | None, str | None]:
    title = _random_text(rng, ratings, 3)
    review = _random_text(rng, ratings, rng.choice([8, 20, 90]))
    edge_case = EDGE_CASE_TEXTS[row_idx // 4 % len(EDGE_CASE_TEXTS)]
    return {
        0: (title, edge_case),
        4: (edge_case, review),
        8: (edge_case, edge_case),
    }.get(row_idx % 12, (title, review))


def _reviews(
    rng: random.Random, label_ratings: list[tuple], label_type: pa.DataType
) -> pa.Table:
    timestamps = [
        None,
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
    ]
    timestamps += [datetime(2024, month, 1) for month in (1, 2, 5, 8, 12)]
    rows = [
        (
            n - 20,
            label,
            *_fields(rng, ratings, n),
            rng.choice([1, 1, 2, None, n]),
            rng.choice(timestamps),
        )
        for n, (label, ratings) in enumerate(label_ratings)
    ]
    types = {"review_id": pa.int64(), "label": label_type, **_TEXT_COLUMN_TYPES}
    return _table(rng, rows, **types, product_id=pa.int64(), posted_at=_TIMESTAMP_TYPE)


def _make_requests_table(rng: random.Random) -> pa.Table:
    rows = []
    for n in range(190):
        received_at = datetime(2025, 1, 2) + timedelta(hours=12 * rng.randrange(20))
        submitted_at = rng.choice(
            [None, received_at, datetime(2024, 3, 10, 2, 30), datetime(2025, 1, 1)]
        )
        session_id = rng.choice([1, 1, None, n // 3])
        product_id = rng.choice([1, 2, None])
        fields = _fields(rng, (rng.choice([1, 5]),), n)
        rows.append((n, *fields, session_id, product_id, submitted_at, received_at))
    id_types = {"session_id": pa.int64(), "product_id": pa.int64()}
    types = {
        "request_id": pa.int64(),
        **_TEXT_COLUMN_TYPES,
        **id_types,
        "submitted_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    }
    return _table(rng, rows + rows[:10] + [rows[1]] * 100, **types)


def _make_records_table(rng: random.Random, texts: list[str | None]) -> pa.Table:
    rows = [
        (n, ["", "a.csv", "A.csv", "x=y/z"][n // 2 % 4], text)
        for n, text in enumerate(texts)
    ]
    types = {"record_id": pa.int64(), "file_name": pa.string(), "raw_text": pa.string()}
    return _table(rng, rows + rows[::3] + [(-1, "only damaged", "?")], **types)


def _make_wide_bundle_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Build tables of coarse weights for known terms and unused codes, with label 2 at index 0."""
    model_names = ("nb", "lr", "svm")
    vocabulary = [*_SAVED_TERMS, *(f"code{n}" for n in range(50))]

    def random_weights() -> list[list[float]]:
        return [[rng.randint(-2, 2) / 4 for _ in range(2)] for _ in model_names]

    keys = enumerate(
        (field, term)
        for field in _TEXT_COLUMN_TYPES
        for term in rng.sample(vocabulary, 60)
    )
    terms = [
        (n << 33, *key, rng.randint(0, 4) / 2, *random_weights()) for n, key in keys
    ]
    models = [
        (name, idx, "21"[idx], rng.randint(0, 1) / 2)
        for name in model_names
        for idx in (0, 1)
    ]
    str_type, float_type = pa.string(), pa.float64()
    value_types = {
        "idf": float_type,
        **dict.fromkeys(model_names, pa.list_(float_type)),
    }
    class_types = {"class_idx": pa.int32(), "label": str_type, "intercept": float_type}
    return {
        "wide_terms": _table(
            rng,
            terms,
            feature_id=pa.int64(),
            field=str_type,
            term=str_type,
            **value_types,
        ),
        "wide_models": _table(rng, models, model=str_type, **class_types),
    }


def _make_registry_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Build bundle registry tables with coarse weights, so tied scores and votes are common."""
    labels_by_bundle = {
        "live": ["1", "2"],
        "prior": ["2", "1"],
        "stars": ["5", "4", "1", "3", "9"],
    }
    terms = [("only_terms", "title", "solid", 0, 1.0)]
    models = [("gaps", "nb", 1, 0.0, [1.0])]
    for bundle, labels in labels_by_bundle.items():
        for field, size in {"title": 12, "review": 20}.items():
            sampled_terms = enumerate(rng.sample(_SAVED_TERMS, size))
            terms += [
                (bundle, field, term, idx, rng.randint(0, 4) / 2)
                for idx, term in sampled_terms
            ]
        models += [
            (
                bundle,
                model,
                idx,
                rng.randint(0, 1) / 2,
                [rng.randint(-2, 2) / 4 for _ in range(32)],
            )
            for model in ("nb", "lr", "svm")
            for idx in range(len(labels))
        ]
    metadata = {
        "gaps": '{"labels": ["2", "1"]}\r\n{"labels": ["1", "2"]}',
        "second_line": '\n{"labels": ["1"]}',
        "numbers": '{"labels": [1, "2"]}',
        "null_label": '{"labels": ["1", null]}',
        "no_list": '{"labels": "[\\"1\\"]"}',
        "empty_list": '{"labels": []}',
        "nested": '{"params": {"labels": ["1"]}}',
        "trailing": '{"labels": ["1"]} x',
        "cut": '{"labels": ["2',
    }
    label_rows = [
        (bundle, labels, '{"labels": ["x"]}')
        for bundle, labels in labels_by_bundle.items()
    ]
    label_rows += [(bundle, [], text) for bundle, text in metadata.items()]
    str_type = pa.string()
    int_type = pa.int32()
    float_type = pa.float64()
    param_types = {"intercept": float_type, "weights": pa.list_(float_type)}
    return {
        "saved_terms": _table(
            rng,
            terms,
            bundle=str_type,
            field=str_type,
            term=str_type,
            idx=int_type,
            idf=float_type,
        ),
        "saved_models": _table(
            rng,
            models,
            bundle=str_type,
            model=str_type,
            class_idx=int_type,
            **param_types,
        ),
        "saved_labels": _table(
            rng,
            label_rows,
            bundle=str_type,
            labels=pa.list_(str_type),
            meta_text=str_type,
        ),
    }
