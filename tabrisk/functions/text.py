"""String trimming, case conversion, slicing, padding and tokenisation. Positions are in code points."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    greatest,
    instr,
    lit,
    lower,
    lpad,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    shiftright,
    split,
    substr,
    upper,
)

from tabrisk.functions.literals import array_literal

# Match one non-whitespace character, and the span from the first to the last. No-break spaces count as whitespace.
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
TRIMMED_TEXT_PATTERN = f"(?s){NON_WHITESPACE_PATTERN}(?:.*{NON_WHITESPACE_PATTERN})?"

# Default English stop words to remove from token lists.
STOP_WORDS = tuple(
    "a an and are as at be by for from in is it its of on or that the this to was with".split()
)

_CASE_METHODS = ("casefold", "capitalize", "title", "swapcase")
_CASE_PREDICATES = ("islower", "isupper")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_extract(text, TRIMMED_TEXT_PATTERN, 0)


def letter_cases(text: Column) -> Column:
    """Return a struct of case conversions and case checks of ``text``, named after Python's string methods.

    Uses a UDF because Spark has no built-in casefold, swapcase or per-word title case with full Unicode mappings.
    """
    fields = [f"{name} string" for name in _CASE_METHODS] + [
        f"{name} boolean" for name in _CASE_PREDICATES
    ]

    @pandas_udf(", ".join(fields))
    def convert_case_udf(values: pd.Series) -> pd.DataFrame:
        str_accessor = values.astype("string[python]").str
        return pd.DataFrame(
            {
                name: getattr(str_accessor, name)()
                for name in _CASE_METHODS + _CASE_PREDICATES
            }
        )

    return (
        convert_case_udf(text)
        .withField("lower", lower(text))
        .withField("upper", upper(text))
    )


def text_slice(text: Column, start: int, stop: int) -> Column:
    """Return the substring from zero-based ``start`` to ``stop`` (exclusive). Negative indices count from the end."""
    start_pos, stop_pos = (
        lit(i) if i >= 0 else greatest(F.length(text) + i, lit(0))
        for i in (start, stop)
    )
    return text.substr(start_pos + 1, greatest(stop_pos - start_pos, lit(0)))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``, which must not be empty."""
    return (
        (F.length(text) - F.length(replace(text, lit(substring)))) / len(substring)
    ).cast("int")


def position(text: Column, substring: str) -> Column:
    """Return the zero-based index of the first occurrence of ``substring``, or -1 if it is not found."""
    return instr(text, substring) - 1


def center(text: Column, width: int, fill: str) -> Column:
    """Pad ``text`` on both sides to at least ``width``. If the padding is odd, the extra character goes on the right."""
    length = F.length(text)
    padded_length = greatest(length, lit(width))
    return rpad(
        lpad(text, shiftright(length + padded_length, 1), fill), padded_length, fill
    )


def zero_fill(text: Column, width: int) -> Column:
    """Left-pad ``text`` with zeros to at least ``width``, inserting them after any leading sign."""
    sign = regexp_extract(text, r"\A[+-]?", 0)
    return concat(
        sign, repeat(lit("0"), width - F.length(text)), substr(text, F.length(sign) + 1)
    )


def interleave(text: Column, separator: str) -> Column:
    """Insert ``separator`` between adjacent characters."""
    return array_join(split(text, ""), separator)


def _find_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: Column) -> Column:
    """Split ``text`` on whitespace without normalising the tokens. Null yields an empty array."""
    return _find_all_matches(text, f"{NON_WHITESPACE_PATTERN}+")


def content_words(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return lowercase tokens in order, with ASCII punctuation and ``stop_words`` removed."""
    stop_list = array_literal(list(stop_words), "array<string>")
    tokens = words(regexp_replace(lower(text), r"\p{Punct}+", ""))
    return F.filter(tokens, lambda token: ~array_contains(stop_list, token))


def extract_index_terms(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, keeping duplicates."""
    return _find_all_matches(lower(text), r"[\p{L}\p{N}_]{2,}")
