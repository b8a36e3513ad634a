"""The Porter2 English stemmer, implemented with regular expressions that run in the JVM.

R1 is the region after the first consonant that follows a vowel, and R2 is the same region within
R1. Most suffixes are removed only when they lie inside one of those regions. While the rules run,
a ``y`` that acts as a consonant is marked as ``Y``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_R1_PREFIX = f"(?>gener|commun|arsen|{_SYLLABLE})"
_R2_PREFIX = _R1_PREFIX + _SYLLABLE
_SHORT_SYLLABLE_END = f"(?:{_CONSONANT}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_CONSONANT})$"

# Porter2 exceptional forms, mapped to their stems.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{word: word for word in "sky news howe atlas cosmos bias andes".split()},
    **{
        word + plural: word
        for word in "inning outing canning herring earring proceed exceed succeed".split()
        for plural in ("", "s")
    },
}

# Suffixes for Porter2 steps 2, 3 and 4, mapped to their replacements.
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Patterns that the text before a suffix must match, in addition to the step's region check.
_SUFFIX_PRECONDITIONS = {
    "ogi": "l$",
    "li": "[cdeghkmnrt]$",
    "ative": f"^{_R2_PREFIX}",
    "ion": "[st]$",
}


def with_stems(df: DataFrame, word_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the stem of each lower-case word in ``word_col``.

    Each step is a separate projection because it references the previous result several times.
    """
    df = df.withColumn(output_col, regexp_replace(word_col, f"(^|{_VOWEL})y", "$1Y"))
    stem = col(output_col)
    for step in (
        _strip_plural(stem),
        _strip_verb_suffix(stem),
        regexp_replace(stem, f"(?<=.{_CONSONANT})[yY]$", "i"),
        _replace_longest_suffix(stem, _STEP_2_SUFFIXES, _R1_PREFIX),
        _replace_longest_suffix(stem, _STEP_3_SUFFIXES, _R1_PREFIX),
        _replace_longest_suffix(stem, _STEP_4_SUFFIXES, _R2_PREFIX),
        _strip_final_letter(stem),
    ):
        df = df.withColumn(output_col, step)
    return df.withColumn(
        output_col,
        coalesce(
            _map_lookup(col(word_col), _IRREGULAR_STEMS), translate(stem, "Y", "y")
        ),
    )


def _strip_plural(word: Column) -> Column:
    long_suffix_pattern = "(ss)es$|(?<=..)(i)e[ds]$|(ie)[ds]$"
    shortened = regexp_replace(word, long_suffix_pattern, "$1$2$3")
    without_s = regexp_replace(word, f"^({_CONSONANT}*+{_VOWEL}.*[^us])s$", "$1")
    return when(word.rlike(long_suffix_pattern), shortened).otherwise(without_s)


def _strip_verb_suffix(word: Column) -> Column:
    root = regexp_replace(word, "(?:ed|ing)(?:ly)?$", "")
    is_short = root.rlike(_SHORT_SYLLABLE_END) & ~root.rlike(f"^{_R1_PREFIX}.")
    return (
        when(~word.rlike("(?:ed|ing)(?:ly)?$"), word)
        .when(
            word.rlike("eed(?:ly)?$"),
            regexp_replace(word, f"^({_R1_PREFIX}.*ee)d(?:ly)?$", "$1"),
        )
        .when(~root.rlike(_VOWEL), word)
        .when(root.rlike(r"([bdfgmnprt])\1$"), regexp_replace(root, ".$", ""))
        .when(root.rlike("(?:at|bl|iz)$") | is_short, concat(root, lit("e")))
        .otherwise(root)
    )


def _replace_longest_suffix(
    word: Column, suffixes: Mapping[str, str], region_prefix: str
) -> Column:
    """Replace the longest matching suffix if it is in the region; never try a shorter one."""
    pattern = f"(?:{'|'.join(suffixes)})$"
    suffix = regexp_extract(word, pattern, 0)
    root = regexp_replace(word, pattern, "")
    region_start = length(regexp_substr(word, lit(f"^{region_prefix}")))
    should_replace = word.rlike(pattern) & (length(root) >= region_start)
    for conditional_suffix, precondition in _SUFFIX_PRECONDITIONS.items():
        if conditional_suffix in suffixes:
            should_replace &= (suffix != conditional_suffix) | root.rlike(precondition)
    return when(should_replace, concat(root, _map_lookup(suffix, suffixes))).otherwise(
        word
    )


def _strip_final_letter(word: Column) -> Column:
    root = regexp_replace(word, ".$", "")
    in_r1 = root.rlike(f"^{_R1_PREFIX}")
    in_r2 = root.rlike(f"^{_R2_PREFIX}")
    has_removable_e = word.endswith("e") & (
        in_r2 | (in_r1 & ~root.rlike(_SHORT_SYLLABLE_END))
    )
    return when(has_removable_e | (word.endswith("ll") & in_r2), root).otherwise(word)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
