"""Column expressions on text: tag words, title words and title scripts.

Everything is built from Spark's string and higher-order array functions,
so words are made inside each task with no Python in the loop. The one
exception is Unicode NFC normalization, which Spark has no built-in for; it
runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Informal contractions the word rules split after the third letter
# (gonna -> gon + na), as a standard English word tokenizer does.
SPLIT_CONTRACTIONS = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]

MIN_TERM_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_runs(text: str | Column) -> Column:
    """Lower-cases text and splits it into maximal runs of ASCII letters a-z.

    Any other character separates words, so 'Café "Top10"' gives caf and top
    and non-Latin words vanish. Null text gives null.
    """
    cleaned = F.regexp_replace(F.lower(_col(text)), "[^a-z]+", " ")
    return F.filter(F.split(cleaned, " "), lambda w: w != F.lit(""))


def tag_words(tags: str | Column) -> Column:
    """The word array of a tags text, contractions split, before stop words are removed."""
    contractions = F.array(*[F.lit(w) for w in SPLIT_CONTRACTIONS])

    def expand(w: Column) -> Column:
        return F.when(
            F.array_contains(contractions, w),
            F.array(F.substring(w, 1, 3), F.substring(w, 4, 100)),
        ).otherwise(F.array(w))

    return F.flatten(F.transform(letter_runs(tags), expand))


def title_words(title: str | Column) -> Column:
    """Distinct lower-cased maximal runs of Unicode letters or digits of a title."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(_col(title)), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


# A letter outside Basic Latin, Latin-1 and the Latin Extended blocks
# (Latin Extended-A, -B, Additional, and -C to -G).
NON_LATIN_LETTER = (
    r"[\p{L}&&[^\x{0000}-\x{024F}\x{1E00}-\x{1EFF}"
    r"\x{2C60}-\x{2C7F}\x{A720}-\x{A7FF}\x{AB30}-\x{AB6F}"
    r"\x{10780}-\x{107BF}\x{1DF00}-\x{1DFFF}]]"
)


def has_non_latin_letter(title: str | Column) -> Column:
    return _col(title).rlike(NON_LATIN_LETTER)


def all_letters_upper(title: str | Column) -> Column:
    """True when the title has letters and none of them is lower-case."""
    t = _col(title)
    return t.rlike(r"\p{L}") & ~t.rlike(r"\p{Ll}")


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def normalized_title(title: str | Column) -> Column:
    """Title trimmed, lower-cased, white-space runs made one space, in Unicode NFC."""
    collapsed = F.regexp_replace(_col(title), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return _nfc(F.lower(trimmed))
