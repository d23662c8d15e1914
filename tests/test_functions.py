"""Test column functions against Python's built-in string and math functions."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tabrisk.functions import dates, numbers, probability, text
from tabrisk.functions.literals import array_literal, map_lookup, sql_text

EDGE_CASE_NAMES = [
    "",
    "a",
    "Große STRAßE",
    "o'neil-SMITH 3rd",
    "ǆemal ΟΔΟΣ",
    " İstanbul ",
    "ŉﬁ",
    "123",
    "😀 AA",
    "x" * 70,
]


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to rows of arguments and collects the results in order."""

    def run(column_fn, rows, schema):
        df = table([row if isinstance(row, tuple) else (row,) for row in rows], schema)
        return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]

    return run


def test_case_conversion_uses_full_unicode_mappings(apply):
    *converted, null_result = apply(
        text.letter_cases, [*EDGE_CASE_NAMES, None], "name string"
    )
    assert set(null_result) == {None}
    for name, cases in zip(EDGE_CASE_NAMES, converted, strict=True):
        assert cases.asDict() == {
            method: getattr(name, method)() for method in cases.asDict()
        }
    assert (converted[2].upper, converted[2].casefold) == (
        "GROSSE STRASSE",
        "grosse strasse",
    )


@pytest.mark.parametrize("start, stop", [(0, 5), (2, 5), (-10, -4), (3, -1), (5, 2)])
def test_text_slice_matches_python_slicing(apply, start, stop):
    slices = apply(
        lambda name: text.text_slice(name, start, stop), EDGE_CASE_NAMES, "name string"
    )
    assert slices == [name[start:stop] for name in EDGE_CASE_NAMES]


def test_padding_does_not_truncate(apply):
    values = ["", "+", "-7", "abc", "1234567"]
    assert apply(lambda v: text.zero_fill(v, 5), values, "v string") == [
        value.zfill(5) for value in values
    ]
    assert apply(lambda v: text.center(v, 6, "*"), values, "v string") == [
        f"{value:*^6}" for value in values
    ]


def test_content_words_accepts_custom_stop_words(apply):
    sentence = "The film's\xa0ending, at LAST… (the end)"
    assert apply(text.content_words, [sentence, None], "t string") == [
        ["films", "ending", "last…", "end"],
        [],
    ]
    assert apply(
        lambda t: text.content_words(t, ["ending"]), ["the ending"], "t string"
    ) == [["the"]]


def test_date_parsing_can_be_restricted_to_one_format(apply):
    date_strings = ["2025-01-05", "05/01/2025", "Jan 5,2025", "2025.01.05"]
    assert apply(dates.iso_date, date_strings, "d string") == ["2025-01-05"] * 4
    assert apply(
        lambda d: dates.iso_date(d, [dates.ISO]), date_strings, "d string"
    ) == ["2025-01-05", None, None, None]


def test_invalid_dates_return_null(apply):
    date_strings = [
        "1500-02-29",
        "2024-04-31",
        "31/02/2024",
        "Foo 5,2024",
        "Jan 0,2024",
        "Jan 5, 2024",
        "2024-01-05\n",
    ]
    assert set(apply(dates.iso_date, date_strings, "d string")) == {None}


def test_ratios_are_rounded_half_up_exactly(apply):
    rows = [(201, 200), (1, 8), (2, 3), (1, 0), (9 * 10**17, 8 * 10**17)]
    assert apply(
        lambda a, b: numbers.rounded_ratio(a, b, 2), rows, "a bigint, b bigint"
    ) == [1.01, 0.13, 0.67, 0, 1.13]


def test_string_literals_preserve_special_characters(spark):
    special_chars = 'it\'s \\n ${spark.app.name} "é"\n'
    row = (
        spark.range(1)
        .select(
            expr(sql_text(special_chars)),
            map_lookup({special_chars: "found"}, lit(special_chars)),
        )
        .first()
    )
    assert tuple(row) == (special_chars, "found")


def test_map_lookup_supports_long_keys_and_array_literal_rejects_wrong_type(spark):
    assert (
        spark.range(1)
        .select(map_lookup({"x" * 60_000: "long", "a": "short"}, lit("a")))
        .first()[0]
        == "short"
    )
    with pytest.raises(Exception, match="JsonToStructs"):
        spark.range(1).select(array_literal(["one"], "array<double>")).collect()


def _student_tail_by_integration(t: float, dof: int) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(start: float) -> float:
        lower_bound = math.atan(start / math.sqrt(dof))
        width = min(math.pi / 2 - lower_bound, 12 / math.sqrt(dof))
        angles = lower_bound + (nodes + 1) * width / 2
        return width * weights @ np.exp(-(dof - 1) / 2 * np.log1p(np.tan(angles) ** 2))

    return integrate_tail(abs(t)) / integrate_tail(0)


def test_student_tail_is_accurate_from_one_to_a_trillion_degrees_of_freedom(apply):
    rows = [
        (t, dof)
        for t in (0.0, 1e-3, -0.7, 1.7, 1.8, 5.0, 30.0)
        for dof in (1, 2, 8, 999, 10**5, 10**8, 10**12)
    ]
    expected = [_student_tail_by_integration(*row) for row in rows]
    p_values = apply(probability.student_two_sided, rows, "t double, freedom bigint")
    assert p_values == pytest.approx(expected, rel=1e-8, abs=0)
    assert apply(
        probability.student_two_sided, [(None, 3), (1.0, 0)], "t double, freedom bigint"
    ) == [None, None]


def test_normal_two_sided_p_value(apply):
    p_values = apply(
        probability.normal_two_sided, [0.0, -1.959963984540054, None], "z double"
    )
    assert p_values == [1, pytest.approx(0.05), None]


def test_binomial_log_pmf_matches_exact_fractions(apply):
    rows = [(0, 1), (1, 1), (8, 10), (29, 60), (30, 31), (1, 5000), (3500, 5000)]
    exact_pmfs = [
        math.comb(n, k) * Fraction(7, 10) ** k * Fraction(3, 10) ** (n - k)
        for k, n in rows
    ]
    log_pmfs = apply(
        lambda k, n: probability.binomial_log_pmf(k, n, 0.7), rows, "k bigint, n bigint"
    )
    assert log_pmfs == pytest.approx(
        [math.log(pmf.numerator) - math.log(pmf.denominator) for pmf in exact_pmfs],
        rel=1e-11,
    )


def test_binomial_log_pmf_is_accurate_for_large_n(apply):
    (log_pmf,) = apply(
        lambda k, n: probability.binomial_log_pmf(k, n, 0.5),
        [(10**12, 2 * 10**12)],
        "k bigint, n bigint",
    )
    assert log_pmf == pytest.approx(-math.log(math.pi * 10**12) / 2, rel=1e-12)
