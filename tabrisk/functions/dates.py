"""Parsing of date strings in mixed formats."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, trim, try_to_date, when


class DateFormat(NamedTuple):
    """A Spark datetime ``pattern`` and the regex (``shape``) that a string must fully match to be parsed with it."""

    pattern: str
    shape: str


ISO = DateFormat("yyyy-MM-dd", r"[1-9]\d{3}-\d{2}-\d{2}")
DOTTED = DateFormat("yyyy.MM.dd", r"[1-9]\d{3}\.\d{2}\.\d{2}")
DAY_FIRST = DateFormat("dd/MM/yyyy", r"\d{2}/\d{2}/[1-9]\d{3}")
MONTH_NAME = DateFormat("MMM d,yyyy", r"[A-Za-z]{3} \d{1,2},[1-9]\d{3}")
COMMON_FORMATS = (ISO, DOTTED, DAY_FIRST, MONTH_NAME)


def parse_date(text: Column, formats: Sequence[DateFormat] = COMMON_FORMATS) -> Column:
    """Parse trimmed ``text`` with the first matching format. Return null if none matches or the date is invalid."""
    trimmed = trim(text)
    return coalesce(
        *[
            try_to_date(when(trimmed.rlike(rf"\A(?:{f.shape})\z"), trimmed), f.pattern)
            for f in formats
        ]
    )


def iso_date(text: Column, formats: Sequence[DateFormat] = COMMON_FORMATS) -> Column:
    """Return the result of :func:`parse_date` as an ISO 8601 string."""
    return parse_date(text, formats).cast("string")
