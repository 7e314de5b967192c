"""English Snowball (Porter2) stemmer for single lowercase words. Spark has no built-in stemmer.

Based on M. F. Porter, "Snowball: a language for stemming algorithms" (2001). A "y" that acts
as a consonant is temporarily marked as "Y" during stemming.
"""

import re

# Words with a fixed stem.
_IRREGULAR = {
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
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}

# Words that are not stemmed further once the plural suffix is removed.
_NOT_INFLECTED = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Derivational suffixes and their replacements, in the order of the algorithm's steps 2, 3 and 4.
_OUTER_SUFFIXES = {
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
_MIDDLE_SUFFIXES = {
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
_INNER_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that are replaced only when preceded by one of the given letters.
_ONLY_AFTER = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_REGIONS = re.compile(
    "(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)(.*?[aeiouy][^aeiouy]|.*)"
)
_SHORT_SYLLABLE = re.compile("(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")


def stem(word: str) -> str:
    """Reduce a word to its stem: "batteries" and "battery" both give "batteri"."""
    if len(word) <= 2:
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]
    word = _CONSONANT_Y.sub(r"\1Y", word)
    regions = _REGIONS.match(word)
    r1, r2 = regions.end(1), regions.end(2)

    word = _strip_plural_suffix(word)
    if word in _NOT_INFLECTED:
        return word
    word = _strip_participle_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    word = _replace_suffix(word, _OUTER_SUFFIXES, r1)
    word = _replace_suffix(word, _MIDDLE_SUFFIXES, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _INNER_SUFFIXES, r2)
    return _strip_final_letter(word, r1, r2).replace("Y", "y")


def get_stem_prefix(word_stem: str) -> str:
    """Return a prefix shared by all words with this stem; only its last two letters may differ."""
    return word_stem[: max(1, len(word_stem) - 2)]


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_participle_suffix(word: str, r1: int) -> str:
    without_ly = word.removesuffix("ly")
    if without_ly.endswith("eed"):
        return without_ly[:-1] if len(without_ly) - 3 >= r1 else word
    if not without_ly.endswith(("ed", "ing")):
        return word
    base = without_ly[:-2] if without_ly.endswith("ed") else without_ly[:-3]
    if not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) <= r1 and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it starts at or after ``region_start``."""
    for start in range(max(0, len(word) - 7), len(word) - 1):
        suffix = word[start:]
        if suffix in replacements:
            has_valid_context = (
                suffix not in _ONLY_AFTER or word[start - 1] in _ONLY_AFTER[suffix]
            )
            return (
                word[:start] + replacements[suffix]
                if start >= region_start and has_valid_context
                else word
            )
    return word


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2:
        return base
    if word.endswith("e") and len(base) >= r1 and not _SHORT_SYLLABLE.search(base):
        return base
    return word
