"""Message text: lengths, characters, letters and words.

Lower-casing is Spark's full Unicode mapping applied to each message alone, so
it may lengthen text (capital I with dot becomes two code points).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hyphen belongs to a word only with an ASCII letter directly on both sides;
# every other hyphen is turned into a separator before words are taken.
LONE_HYPHEN = r"(?<![a-z])-|-(?![a-z])"
# Words are maximal runs of ASCII letters, ASCII apostrophes and joining hyphens.
WORD = r"[a-z'-]+"


def message_length(contents: Column) -> Column:
    """Code points of the text as sent; null text has no length."""
    return F.length(contents)


def lowered_length(contents: Column) -> Column:
    """Code points after lower-casing; null text counts 0."""
    return F.coalesce(F.length(F.lower(contents)), F.lit(0))


def code_points(contents: Column) -> Column:
    """Array of the code points of the lower-cased text (null for null text).

    Splitting on the empty pattern cuts between code points (a surrogate pair
    stays whole); empty text yields one empty piece, which is removed.
    """
    return F.array_remove(F.split(F.lower(contents), ""), "")


def letter_count(lowered: Column, letter: str) -> Column:
    """How often an ASCII letter occurs in lower-cased text (null for null text)."""
    return F.octet_length(lowered) - F.octet_length(F.replace(lowered, F.lit(letter), F.lit("")))


def tokenize(contents: Column) -> Column:
    """Words of a message in order; null text gives null, wordless text []."""
    spaced = F.regexp_replace(F.lower(contents), LONE_HYPHEN, " ")
    return F.regexp_extract_all(spaced, F.lit(WORD), 0)


def word_count(contents: Column) -> Column:
    """Number of words of a message; null text counts 0."""
    return F.coalesce(F.size(tokenize(contents)), F.lit(0)).cast("long")


#: Numbers taken from a message's text, by the name of the column that holds them.
MEASURES = {"text_length": message_length, "text_chars": lowered_length, "text_words": word_count}


def with_measures(messages: DataFrame, names: list[str]) -> DataFrame:
    """The messages with the named measures in place of their text, so that later
    shuffles move a few numbers only."""
    return messages.withColumns({name: MEASURES[name](messages["contents"]) for name in names}).drop("contents")


def text_measure(messages: DataFrame, name: str) -> Column:
    """A measure of each message: its column if there is one, else taken from the text."""
    return F.col(name) if name in messages.columns else MEASURES[name](F.col("contents"))
