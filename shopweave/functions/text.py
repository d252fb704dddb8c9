"""Tokenization, stop word removal and stemming for text search."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.binding import bind

# Regex implementation of the Porter stemmer ("An algorithm for suffix stripping", 1980). During
# stemming, Y marks a consonant y and + marks where -ed or -ing was removed. Patterns that scan a
# word are anchored at its start, so matching time is linear in the word length.
_V, _C = "[aeiouy]", "[^aeiouy]"
_CONTAINS_VOWEL = f"^{_C}*+{_V}"
_MEASURE_GT_0 = f"^{_C}*+{_V}++{_C}"
_MEASURE_GT_1 = f"^{_C}*+{_V}++{_C}++{_V}++{_C}"
_SHORT_WORD = f"^{_C}++{_V}[^aeiouywxY]"

_INFLECTION_RULES = (
    (f"(^|{_V})y", "$1Y"),
    ("(?<=ss|i)es$|(?<!s)s$", ""),
    (f"({_CONTAINS_VOWEL}.*)(?:(?<!e)ed|ing)$", "$1+"),
    (f"({_MEASURE_GT_0}.*ee)d$", "$1"),
    (rf"(at|bl|iz|{_SHORT_WORD})\+$", "$1e"),
    (r"([^aeiouylsz])\1\+$", "$1"),
    (r"\+$", ""),
    (f"({_CONTAINS_VOWEL}.*)[yY]$", "$1i"),
)
_DOUBLE_SUFFIXES = {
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
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
_CLEANUP_RULES = (
    (f"^(?!{_SHORT_WORD}e$)({_MEASURE_GT_0}.*)e$", "$1"),
    (f"(?={_MEASURE_GT_1})(.*l)l$", "$1"),
    ("Y", "y"),
)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def stem_english_terms(
    text: Column | str, stop_words: Sequence[str] | None = None
) -> Column:
    """Return stemmed tokens in order, excluding stop words (Spark's English list by default)."""
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_word_array = F.split(F.lit(" ".join(stop_words)), " ")
    filtered_terms = F.filter(
        tokenize(text), lambda term: ~F.array_contains(stop_word_array, term)
    )
    return F.transform(filtered_terms, english_stem)


def english_stem(word: Column) -> Column:
    """Return a lowercase word's Porter stem. Terms with characters outside a-z are unchanged."""
    stem = _apply_rules(word, _INFLECTION_RULES)
    stem = bind(stem, partial(_replace_suffix, _DOUBLE_SUFFIXES, _MEASURE_GT_0))
    stem = bind(stem, partial(_replace_suffix, _DERIVATIONAL_SUFFIXES, _MEASURE_GT_0))
    stem = bind(stem, partial(_replace_suffix, _FINAL_SUFFIXES, _MEASURE_GT_1))
    return F.when(
        word.rlike("^[a-z]{3,}+$"), _apply_rules(stem, _CLEANUP_RULES)
    ).otherwise(word)


def _apply_rules(word: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in rules:
        word = F.regexp_replace(word, pattern, replacement)
    return word


def _replace_suffix(
    replacements: Mapping[str, str], stem_needs: str, word: Column
) -> Column:
    """Replace the longest matching suffix if the remaining stem matches ``stem_needs``."""
    suffix_pattern = "|".join(
        "(?<=[st])ion" if suffix == "ion" else suffix for suffix in replacements
    )
    suffix = F.regexp_extract(word, f"(?:{suffix_pattern})$", 0)
    stem = F.regexp_replace(word, f"(?:{suffix_pattern})$", "")
    suffix_map = F.str_to_map(
        F.lit(",".join(f"{old}:{new}" for old, new in replacements.items()))
    )
    return F.coalesce(
        F.when(stem.rlike(stem_needs), F.concat(stem, suffix_map[suffix])), word
    )
