"""Vectorised Porter stemmer for arrays of lowercase tokens.

Implements the rules from M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.
The extended variant adds the later amendments that common NLP toolkits apply by default,
and is required for scoring with vocabularies built by those toolkits.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.functions.word_endings import WordBufferView

# Rules from the paper, mapping each suffix to its replacement.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Step 2 of the extended variant, where the "bli" rule replaces the "abli" rule.
EXTENDED_STEP_2 = {
    suffix: new for suffix, new in STEP_2.items() if suffix != "abli"
} | {
    "bli": "ble",
    "fulli": "ful",
    "ogi": "og",
}

# Suffixes whose rule applies only when the stem ends in one of the given letters.
REQUIRED_STEM_ENDINGS = {"ion": ("s", "t"), "ogi": ("l",)}

# Whole words that the extended variant looks up instead of stemming.
IRREGULAR_FORMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}


def porter_stems(tokens: pa.Array, extended: bool = False) -> pa.Array:
    """Stem an array of non-null tokens. Tokens of one or two characters are left unchanged."""
    if len(tokens) == 0:
        return tokens
    all_words = WordBufferView.of(tokens)
    words = all_words[pc.utf8_length(tokens).to_numpy() > 2]
    _step_1a(words, extended)
    _step_1b(words[words.end_in("ed", "ing")], extended)
    _step_1c(words[words.end_in("y")], extended)
    for rules in [{"alli": "al"}, EXTENDED_STEP_2] if extended else [STEP_2]:
        _replace_suffixes(words, rules, least_measure=1)
    _replace_suffixes(words, STEP_3, least_measure=1)
    _replace_suffixes(words, STEP_4, least_measure=2)
    _step_5(words[words.end_in("e", "ll")], extended)
    if not extended:
        return all_words.to_arrow()
    irregular_idx = pc.index_in(tokens, pa.array(list(IRREGULAR_FORMS)))
    return pc.coalesce(
        pa.array(IRREGULAR_FORMS.values()).take(irregular_idx), all_words.to_arrow()
    )


def _replace_suffixes(
    words: WordBufferView, rules: Mapping[str, str], least_measure: int
) -> None:
    """Replace only the longest matching suffix, if the stem's measure is >= ``least_measure``."""
    suffixes = sorted(rules, key=len, reverse=True)
    candidates = words[words.end_in(*suffixes)]
    unmatched = np.True_
    for suffix, has_suffix in zip(suffixes, candidates.endings(*suffixes)):
        matched = candidates[has_suffix & unmatched]
        unmatched = unmatched & ~has_suffix
        if suffix in REQUIRED_STEM_ENDINGS:
            matched = matched[
                matched.end_in(
                    *(letter + suffix for letter in REQUIRED_STEM_ENDINGS[suffix])
                )
            ]
        matched[matched.measure(len(suffix)) >= least_measure].change_ending(
            len(suffix), rules[suffix]
        )


def _ends_in_short_syllable(
    words: WordBufferView, suffix_length: int, extended: bool
) -> np.ndarray:
    """Check Porter's *o condition: consonant, vowel, then a consonant other than w, x or y."""
    stem_length = words.length() - suffix_length
    ends_in_vowel_consonant = words.vowel_at(suffix_length + 1) & ~words.vowel_at(
        suffix_length
    )
    ends_in_wxy = np.isin(words.letter_at(suffix_length), list(b"wxy"))
    meets_original_rule = (
        (stem_length > 2) & ~words.vowel_at(suffix_length + 2) & ~ends_in_wxy
    )
    return ends_in_vowel_consonant & (
        meets_original_rule | (extended & (stem_length == 2))
    )


def _step_1a(words: WordBufferView, extended: bool) -> None:
    if extended:
        words[words.end_in("ies") & (words.length() == 4)].change_ending(1)
    _replace_suffixes(words, STEP_1A, least_measure=0)


def _step_1b(words: WordBufferView, extended: bool) -> None:
    ing, eed, ied = words.endings("ing", "eed", "ied")
    ied &= extended
    suffix_length = np.where(ing, 3, 2)
    strip_suffix = ~eed & ~ied & words.have_vowel(suffix_length)
    strip_final_d = (eed & (words.measure(3) > 0)) | (ied & (words.length() == 4))
    words.change_ending(
        np.select([strip_final_d, strip_suffix | ied], [1, suffix_length])
    )

    stems = words[strip_suffix]
    has_double_consonant = stems.end_in_double_consonant() & ~stems.end_in(
        "l", "s", "z"
    )
    is_short = (stems.measure() == 1) & _ends_in_short_syllable(stems, 0, extended)
    stems[is_short | stems.end_in("at", "bl", "iz")].change_ending(0, "e")
    stems[has_double_consonant].change_ending(1)


def _step_1c(words: WordBufferView, extended: bool) -> None:
    replace_y = (
        (words.length() > 2) & ~words.vowel_at(1) if extended else words.have_vowel(1)
    )
    words[replace_y].change_ending(1, "i")


def _step_5(words: WordBufferView, extended: bool) -> None:
    least_measure = np.where(_ends_in_short_syllable(words, 1, extended), 2, 1)
    words[words.end_in("e") & (words.measure(1) >= least_measure)].change_ending(1)
    words[words.end_in("ll") & (words.measure() > 1)].change_ending(1)
