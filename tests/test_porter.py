"""Test the Porter stemmer against known examples and a SQL reference implementation."""

import itertools
import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tonemill.functions import porter
from tonemill.queries import shared_sql

# Words and their expected stems under the published Porter rules.
PUBLISHED_STEM_PAIRS = """
    caresses caress, ponies poni, ties ti, caress caress, cats cat, feed feed, agreed agre,
    plastered plaster, bled bled, motoring motor, sing sing, conflated conflat, troubled troubl,
    sized size, hopping hop, falling fall, hissing hiss, fizzed fizz, failing fail, filing file,
    happy happi, sky sky, toy toi, relational relat, rational ration, conformably conform,
    vietnamization vietnam, hopefulness hope, sensibility sensibl, triplicate triplic,
    electrical electr, replacement replac, adoption adopt, opinion opinion, probate probat,
    rate rate, cease ceas, controlling control, roll roll, generalizations gener, oscillators oscil,
    as as, is is, s s, possibly possibli, geology geologi, syzygy syzygi, 1990s 1990, a_1ing a_1
"""

# Words and their expected stems under the extended rules.
EXTENDED_STEM_PAIRS = """
    skies sky, dying die, news news, innings inning, succeed succeed, ties tie, ponies poni,
    died die, cried cri, toy toy, cry cri, enjoy enjoy, possibly possibl, geology geolog,
    hopefully hope, conditionally condit, using use, owed owe, age age
"""


def stem_words(words, extended=False):
    return porter.porter_stems(pa.array(words, pa.string()), extended).to_pylist()


@pytest.mark.parametrize(
    ("examples", "extended"),
    [(PUBLISHED_STEM_PAIRS, False), (EXTENDED_STEM_PAIRS, True)],
)
def test_stems_match_known_examples(examples, extended):
    expected = dict(pair.split() for pair in examples.split(","))
    assert dict(zip(expected, stem_words(list(expected), extended))) == expected


@pytest.mark.parametrize("extended", [False, True])
def test_synthetic_word_stems_match_sql_reference(extended):
    rng = random.Random(3)
    suffixes = [
        "",
        "ed",
        "ing",
        "eed",
        "ied",
        "e",
        "y",
        "s",
        "ies",
        "ll",
        "at",
        "bl",
        "iz",
    ]
    fragments = [
        *"aeiouyybclstwxz1_",
        *suffixes * 3,
        *porter.STEP_2,
        *porter.EXTENDED_STEP_2,
    ]
    fragments += [*porter.STEP_3, *porter.STEP_4]
    long_words = (
        "".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(15_000)
    )
    short_words = map("".join, itertools.product(*[["", *"aybwl"]] * 3, suffixes))
    words = pa.table({"token": sorted({*long_words, *short_words} - {""})})
    with duckdb.connect() as connection:
        connection.register("words", words)
        expected = dict(
            connection.sql(shared_sql.stems_sql("words", extended)).fetchall()
        )
    assert dict(zip(expected, stem_words(list(expected), extended))) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("aeiysdgnlté語", max_size=9), max_size=8), st.booleans())
def test_batch_stemming_matches_per_word_stemming(words, extended):
    batch_stems = stem_words(words, extended)
    assert batch_stems == [stem_words([word], extended)[0] for word in words]
    assert all(
        bool(word) <= len(stem) <= len(word) for word, stem in zip(words, batch_stems)
    )


def test_stems_array_slice_without_mutating_input():
    words = pa.array(["ponies", "cats", "hopping"])
    assert porter.porter_stems(words.slice(1)).to_pylist() == ["cat", "hop"]
    assert words.to_pylist() == ["ponies", "cats", "hopping"]
