"""Tweet cleaning as JVM expressions. Every rule is case-sensitive and usable on its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# What cleaning removes. Stored models only fit text that was cleaned with these very patterns.
URL_PATTERN = r"http\S+"
MENTION_PATTERN = r"@\w+"
HASH_MARK = "#"
RETWEET_MARK = "RT"
NON_WORD_PATTERN = r"[^\w ]"
DIGIT_PATTERN = r"\d"
SINGLE_LETTER_PATTERN = "[a-zA-Z]"
TIME_SUFFIX_PATTERN = "[aptsnAPTSNR][mhtdMHTD]"


def strip_text(text: Column | str) -> Column:
    """Strip white space of any script from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_links(text: Column | str) -> Column:
    """Delete ``http`` with everything up to the next ASCII white space."""
    return F.regexp_replace(text, URL_PATTERN, "")


def remove_mentions(text: Column | str) -> Column:
    """Delete ``@`` with the word after it."""
    return F.regexp_replace(text, MENTION_PATTERN, "")


def remove_hash_marks(text: Column | str) -> Column:
    """Delete ``#`` and keep the tag as a word."""
    return F.replace(text, F.lit(HASH_MARK))


def remove_retweet_marks(text: Column | str) -> Column:
    """Delete ``RT``, also inside words."""
    return F.replace(text, F.lit(RETWEET_MARK))


def blank_colons(text: Column | str) -> Column:
    """Turn colons into spaces."""
    return F.replace(text, F.lit(":"), F.lit(" "))


def blank_non_words(text: Column | str) -> Column:
    """Turn every character but ASCII letters, digits and underscores into a space."""
    return F.regexp_replace(text, NON_WORD_PATTERN, " ")


def remove_digits(text: Column | str) -> Column:
    """Delete ASCII digits, joining whatever stood around them."""
    return F.regexp_replace(text, DIGIT_PATTERN, "")


def remove_single_letters(text: Column | str) -> Column:
    """Delete words of one letter."""
    return F.regexp_replace(text, rf"\b{SINGLE_LETTER_PATTERN}\b", "")


def remove_time_suffixes(text: Column | str) -> Column:
    """Delete what times and ordinals leave behind (``pm``, ``th``), and look-alikes (``at``)."""
    return F.regexp_replace(text, rf"\b{TIME_SUFFIX_PATTERN}\b", "")


def squeeze_spaces(text: Column | str) -> Column:
    """Shorten runs of spaces to one."""
    return F.regexp_replace(text, " {2,}", " ")


def trim_spaces(text: Column | str) -> Column:
    """Strip spaces from both ends."""
    return F.trim(text)


CLEANING_RULES = (
    strip_text,
    remove_links,
    remove_mentions,
    remove_hash_marks,
    remove_retweet_marks,
    blank_colons,
    blank_non_words,
    remove_digits,
    remove_single_letters,
    remove_time_suffixes,
    squeeze_spaces,
    trim_spaces,
)


def clean_text(text: Column | str) -> Column:
    """The outcome of all ``CLEANING_RULES`` in order: ASCII words between single spaces.

    Cleaning is the costliest step of every job, so this makes fewer passes than there are rules.
    Once only words and spaces are left, a single pattern drops each space that leads an empty
    word, a single letter or a time suffix, together with that word.
    """
    unmarked = remove_retweet_marks(
        remove_hash_marks(remove_mentions(remove_links(strip_text(text))))
    )
    space = F.lit(" ")
    words = F.concat(space, remove_digits(blank_non_words(unmarked)), space)
    return trim_spaces(
        F.regexp_replace(
            words, f" (?:{TIME_SUFFIX_PATTERN}|{SINGLE_LETTER_PATTERN}|)(?= )", ""
        )
    )
