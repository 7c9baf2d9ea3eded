"""Stemmer for lowercase words, based on Porter (1980), "An Algorithm for Suffix Stripping".

Differences from the paper: short words and a few irregular forms are special-cased, ``ies`` and
``ied`` keep their ``e`` in four-letter words, ``y`` is replaced only after a consonant, and
``bli``, ``fulli`` and ``logi`` are also treated as suffixes.
"""

from __future__ import annotations

from functools import lru_cache

from moodmill.domain import WORD_CACHE_SIZE

# Words that the rules would stem incorrectly.
IRREGULAR_STEMS = {
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "innings": "inning",
    "outings": "outing",
    "cannings": "canning",
}
INVARIANT_WORDS = frozenset(
    "inning outing canning sky news howe proceed exceed succeed".split()
)

# Suffixes and their replacements for steps 2, 3 and 4 of the paper.
COMPOUND_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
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
    "fulli": "ful",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = tuple(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()
)


@lru_cache(maxsize=WORD_CACHE_SIZE)
def stem(word: str) -> str:
    """Return the word's stem. Recent results are cached per worker."""
    if len(word) < 3 or word in INVARIANT_WORDS:
        return word
    if word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[word]
    for step in (
        _strip_plural,
        _strip_participle,
        _replace_final_y,
        _replace_compound_suffix,
        _replace_derivational_suffix,
        _strip_residual_suffix,
        _strip_final_e_or_l,
    ):
        word = step(word)
    return word


def _consonant_vowel_pattern(word: str) -> str:
    """Encode the word as ``v`` for each vowel and ``c`` for each consonant."""
    letter_types = []
    letter_type = ""
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        letter_types.append(letter_type)
    return "".join(letter_types)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    """Check whether the word is VC (``at``), or has measure 1 and ends in CVC (``hop``).

    The last consonant of a CVC ending must not be ``w``, ``x`` or ``y``.
    """
    pattern = _consonant_vowel_pattern(word)
    ends_with_cvc = pattern.endswith("cvc") and word[-1] not in "wxy"
    return pattern == "vc" or (ends_with_cvc and pattern.count("vc") == 1)


def _split_longest_suffix(word: str, suffixes: tuple[str, ...]) -> tuple[str, str]:
    if not word.endswith(suffixes):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _strip_plural(word: str) -> str:
    if not word.endswith("s") or word.endswith("ss"):
        return word
    if word.endswith("sses") or (word.endswith("ies") and len(word) != 4):
        return word[:-2]
    return word[:-1]


def _strip_participle(word: str) -> str:
    base, suffix = _split_longest_suffix(word, ("ied", "eed", "ed", "ing"))
    if suffix == "ied":
        return base + ("ie" if len(word) == 4 else "i")
    if suffix == "eed":
        return base + "ee" if _measure(base) else word
    if not suffix or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short_syllable(base):
        return base + "e"
    has_double_consonant = base.endswith(base[-1] * 2) and _consonant_vowel_pattern(
        base
    ).endswith("c")
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


def _replace_final_y(word: str) -> str:
    if (
        word.endswith("y")
        and len(word) > 2
        and _consonant_vowel_pattern(word).endswith("cv")
    ):
        return word[:-1] + "i"
    return word


def _replace_compound_suffix(word: str) -> str:
    base, suffix = _split_longest_suffix(word, tuple(COMPOUND_SUFFIXES))
    if not suffix or not _measure(base + "l" if suffix == "logi" else base):
        return word
    stemmed = base + COMPOUND_SUFFIXES[suffix]
    return _replace_compound_suffix(stemmed) if suffix == "alli" else stemmed


def _replace_derivational_suffix(word: str) -> str:
    base, suffix = _split_longest_suffix(word, tuple(DERIVATIONAL_SUFFIXES))
    return base + DERIVATIONAL_SUFFIXES[suffix] if suffix and _measure(base) else word


def _strip_residual_suffix(word: str) -> str:
    base, suffix = _split_longest_suffix(word, RESIDUAL_SUFFIXES)
    if not suffix or (suffix == "ion" and not base.endswith(("s", "t"))):
        return word
    return base if _measure(base) > 1 else word


def _strip_final_e_or_l(word: str) -> str:
    if word.endswith("e") and _measure(word[:-1]) and not _is_short_syllable(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
