"""Reference Porter2 stemmer using plain string operations, to verify the regex implementation."""

VOWELS = "aeiouy"
STEP_2_SUFFIXES = dict(pair.split(":") for pair in """
    tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate
    ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive
    biliti:ble bli:ble ogi:og fulli:ful lessli:less li:
    """.split())
STEP_3_SUFFIXES = dict(pair.split(":") for pair in """
    tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:
    """.split())
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def stem(word: str) -> str:
    """Return the stem of a regular word. The algorithm's exception list is not applied."""
    if len(word) <= 2:
        return word
    marked = ""
    for letter in word:
        marked += (
            "Y" if letter == "y" and (not marked or marked[-1] in VOWELS) else letter
        )
    prefix = next(
        (p for p in ("gener", "commun", "arsen") if marked.startswith(p)), None
    )
    r1 = len(prefix) if prefix else find_region_start(marked, 0)
    r2 = find_region_start(marked, r1)

    word = strip_verb_suffix(strip_plural(marked), r1)
    if word[-1] in "yY" and len(word) > 2 and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    root, suffix = split_longest_suffix(word, STEP_2_SUFFIXES)
    valid_endings = {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix)
    if (
        suffix
        and len(root) >= r1
        and (valid_endings is None or root[-1] in valid_endings)
    ):
        word = root + STEP_2_SUFFIXES[suffix]
    root, suffix = split_longest_suffix(word, STEP_3_SUFFIXES)
    if suffix and len(root) >= (r2 if suffix == "ative" else r1):
        word = root + STEP_3_SUFFIXES[suffix]
    root, suffix = split_longest_suffix(word, STEP_4_SUFFIXES)
    if len(root) >= r2 and (suffix != "ion" or root[-1] in "st"):
        word = root

    root = word[:-1]
    if word[-1] == "e" and (
        len(root) >= r2 or (len(root) >= r1 and not ends_with_short_syllable(root))
    ):
        word = root
    elif word.endswith("ll") and len(root) >= r2:
        word = root
    return word.replace("Y", "y")


def strip_plural(word: str) -> str:
    root, suffix = split_longest_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        return root + "ss"
    if suffix in ("ied", "ies"):
        return root + ("i" if len(root) > 1 else "ie")
    return root if suffix == "s" and set(root[:-1]) & set(VOWELS) else word


def strip_verb_suffix(word: str, r1: int) -> str:
    root, suffix = split_longest_suffix(
        word, ["eed", "eedly", "ed", "edly", "ing", "ingly"]
    )
    if suffix.startswith("eed"):
        return root + "ee" if len(root) >= r1 else word
    if not suffix or not set(root) & set(VOWELS):
        return word
    if root[-2:] in ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"):
        return root[:-1]
    is_short = len(root) <= r1 and ends_with_short_syllable(root)
    return root + "e" if root.endswith(("at", "bl", "iz")) or is_short else root


def find_region_start(word: str, start: int) -> int:
    candidates = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i - 1] in VOWELS and word[i] not in VOWELS
    )
    return next(candidates, len(word))


def ends_with_short_syllable(word: str) -> bool:
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")


def split_longest_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix
