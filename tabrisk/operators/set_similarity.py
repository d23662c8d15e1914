"""Exact similarity self-joins: Hamming distance on strings and Jaccard similarity on word sets."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, length

from tabrisk.functions.text import words
from tabrisk.operators.joins import many_to_many_join
from tabrisk.operators.terms import Profiles, rename_for_self_join, with_both_sides
from tabrisk.runtime import materialize


def find_hamming_pairs(
    df: DataFrame, column: str, max_distance: int, min_matching_segments: int = 3
) -> DataFrame:
    """Return all pairs of distinct, equal-length values within Hamming distance ``max_distance``, with row counts.

    Character positions are assigned round-robin to ``max_distance + min_matching_segments`` segments, so a common
    prefix cannot fill a whole segment. A qualifying pair must match on at least ``min_matching_segments`` of them, so
    only those candidate pairs are compared.
    """
    num_segments = max_distance + min_matching_segments
    value_counts = (
        df.filter(length(column) > 0)
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("rows"))
    )
    segment_exprs = [
        f"filter(letters, (letter, at) -> at % {num_segments} = {segment}) AS s{segment}"
        for segment in range(num_segments)
    ]
    signatures_sql = ", ".join(
        f"xxhash64({index}, length(value), {', '.join(f's{segment}' for segment in segments)})"
        for index, segments in enumerate(
            combinations(range(num_segments), min_matching_segments)
        )
    )
    signatures_df = value_counts.selectExpr(
        "*", "split(value, '') AS letters"
    ).selectExpr("value", "rows", *segment_exprs)
    signatures_df = materialize(
        signatures_df.selectExpr(
            "value", "rows", f"array({signatures_sql}) AS signatures"
        )
    )
    left, right = (
        signatures_df.selectExpr(
            f"value AS value_{side}",
            f"rows AS rows_{side}",
            "explode(signatures) AS signature",
        )
        for side in "ab"
    )
    candidates = many_to_many_join(
        left, right, ["signature"], spread_by="value_a"
    ).filter("value_a < value_b")
    distance_sql = "size(array_remove(zip_with(split(value_a, ''), split(value_b, ''), (a, b) -> a = b), true))"
    distances = candidates.selectExpr(
        "value_a", "value_b", f"{distance_sql} AS distance", "rows_a", "rows_b"
    )
    return distances.filter(col("distance") <= max_distance).distinct()


def find_jaccard_pairs(
    df: DataFrame, id_col: str, text_col: str, threshold: Fraction
) -> DataFrame:
    """Return all document pairs whose word sets have a Jaccard index of at least ``threshold``, which must be positive.

    Uses prefix and positional filtering (Xiao et al., 2008): with words ordered from rare to common, a pair can only
    qualify if enough words remain in both documents at the first one they share. Documents are therefore joined on
    their rarest words only, and the candidates are then compared in full.
    """
    profiles = Profiles.of(df, id_col, array_distinct(words(col(text_col))))
    term_sets = profiles.distinct.selectExpr(
        "profile", "entries.term_id AS terms", "size(entries) + private AS size"
    )
    numerator = threshold.numerator
    denominator = threshold.denominator

    postings = term_sets.selectExpr(
        "profile", "size", "size(terms) AS listed", "posexplode(terms) AS (at, term_id)"
    )
    suffix_lengths = postings.selectExpr(
        "profile", "size", "term_id", "listed - at AS rest"
    )
    prefixes = suffix_lengths.filter(f"rest * {denominator} >= size * {numerator}")
    prefix_matches = many_to_many_join(
        prefixes,
        rename_for_self_join(prefixes, "term_id"),
        ["term_id"],
        spread_by="profile",
    )
    filtered_matches = prefix_matches.filter(
        f"profile < other AND least(rest, other_rest) * {numerator + denominator} >= (size + other_size) * {numerator}"
    )
    candidates = (
        filtered_matches.select("profile", "other")
        .union(profiles.self_pairs())
        .distinct()
    )

    overlaps = with_both_sides(candidates, term_sets).selectExpr(
        "profile",
        "other",
        "size(array_intersect(terms, other_terms)) AS shared_tokens",
        "size + other_size AS both",
    )
    pairs = overlaps.selectExpr(
        "profile", "other", "shared_tokens", "int(both - shared_tokens) AS all_tokens"
    )
    similar_pairs = pairs.filter(
        f"shared_tokens * {denominator}L >= all_tokens * {numerator}L"
    )
    return profiles.text_pairs(similar_pairs).selectExpr(
        "*", "shared_tokens / all_tokens AS jaccard"
    )
