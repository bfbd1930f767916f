"""Tokenization and word validation rules.

The expressions read each row's language rules from three columns: `foreign_pattern`, `one_letter_words`
and `prohibited_text`. These can be literals or come from a rule table.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Language:
    """A language's code, display name, lower-case alphabet and exceptions."""

    lang: str
    name: str
    letters: str
    one_letter_words: tuple[str, ...] = ()
    prohibited_text: str = ""


# The alphabets and exceptions of the two built-in languages.
ENGLISH = Language("en", "English", string.ascii_lowercase, one_letter_words=("a", "i"))
FINNISH = Language(
    "fi", "Finnish", string.ascii_lowercase + "åäö", prohibited_text="wiki"
)
LANGUAGES = (ENGLISH, FINNISH)


def invalid_char_pattern(letters: Column) -> Column:
    """Build a regex matching any character other than the given letters (in either case), a hyphen or a space.

    The letters are listed individually because Java matches them about three times faster than ranges.
    """
    escaped = F.regexp_replace(
        F.concat(letters, F.upper(letters)), r"\p{Punct}", r"\\$0"
    )
    return F.concat(F.lit("[^"), escaped, F.lit(r" \-]"))


def remove_invalid_chars(text: str) -> Column:
    """Remove characters that match `foreign_pattern` from the text."""
    return F.regexp_replace(text, F.col("foreign_pattern"), F.lit(""))


def tokenize_line(text: str, strict: bool = False) -> Column:
    """Clean and lowercase a line, then split it on spaces into one element per raw token.

    Lenient mode removes invalid characters. Strict mode replaces each with a double hyphen so that
    `is_valid_word` rejects the whole token.
    """
    cleaned = (
        F.regexp_replace(text, F.col("foreign_pattern"), F.lit("--"))
        if strict
        else remove_invalid_chars(text)
    )
    return F.split(F.lower(cleaned), " ")


def rejection_reason(token: Column) -> Column:
    """Return the first validation rule that a cleaned token fails, or null if it is valid."""
    prohibited = F.col("prohibited_text")
    return (
        F.when(token == "", "nothing_left")
        .when(
            token.startswith("-") | token.endswith("-") | token.contains("--"),
            "bad_hyphen",
        )
        .when((prohibited != "") & token.contains(prohibited), "prohibited")
        .when(
            (F.length(token) == 1) & (F.array_position("one_letter_words", token) == 0),
            "one_letter",
        )
    )


def is_valid_word(token: Column) -> Column:
    """Check whether a cleaned token passes all validation rules."""
    return rejection_reason(token).isNull()
