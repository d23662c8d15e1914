"""Exact TF-IDF cosine similarity joins: all pairs above a threshold, and the top-k matches for each text.

Prefix filtering: terms are ordered by ascending document frequency, and each posting stores ``rest``, the norm of its
text's vector from that term on (the suffix norm). By Cauchy-Schwarz, the suffixes of two texts contribute at most the
product of their norms. Texts are therefore joined on a term only if that product can still reach the threshold, which
keeps common terms out of the join without affecting the result.

A tighter upper bound is applied inside the join, before any pair is shuffled. The terms after the join term are hashed
into a few buckets (``lane``), each summarised by its norm and a term bitmask; a bucket counts only if the masks overlap.

With a fixed threshold, short texts can be pruned further. Unless a single term has enough weight by itself, a similar
pair must share two terms, so these texts are joined on term pairs, which stay selective even when each term is common.

For top-k search, an initial lower bound gives each text its own threshold, from which ``find_top_k_matches`` starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tabrisk.functions.literals import array_literal
from tabrisk.functions.text import extract_index_terms
from tabrisk.operators.best_matches import (
    SIMILARITY_DECIMALS,
    SIMILARITY_TOLERANCE,
    find_top_k_matches,
)
from tabrisk.operators.joins import lookup_join, many_to_many_join
from tabrisk.operators.ordering import get_top_n_per_group
from tabrisk.operators.terms import Profiles, rename_for_self_join, idf, with_both_sides
from tabrisk.runtime import materialize, get_parallelism

# More buckets leave fewer candidate pairs to score in full, but make every posting wider.
_NUM_TERM_BUCKETS = 8

# Terms with a document frequency above _COMMON_TERM_DOC_FREQ are also joined on their quantised suffix norm (level),
# so postings that cannot reach the threshold are never compared.
_COMMON_TERM_DOC_FREQ = 64
_LEVELS = 10

# Number of highest-weight postings per term used to compute a text's initial top-k lower bound.
_SEEDS_PER_TERM = 5

# Texts with at most this many shared terms (terms that also occur in other texts) are joined on term pairs.
_PAIRED_TERMS = 96


def find_cosine_pairs(
    df: DataFrame, key: str, text: str, threshold: float
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` whose ``similarity`` is at least ``threshold``, which must be positive."""
    profiles, vectors_df, weights_df = _build_inverted_index(df, key, text)
    postings_df = materialize(_add_suffix_stats(weights_df))
    min_similarity = threshold - SIMILARITY_TOLERANCE
    probes_df = postings_df.filter(
        (col("terms") > _PAIRED_TERMS) | (col("weight") >= min_similarity)
    )
    single_term_df = _find_candidate_pairs(
        probes_df.withColumn("needed", lit(min_similarity)),
        postings_df,
        "profile != other",
    )
    ordered_pairs_df = single_term_df.select(
        least("profile", "other").alias("profile"),
        greatest("profile", "other").alias("other"),
    )
    candidates_df = ordered_pairs_df.union(
        _find_two_term_candidates(
            postings_df.filter(col("terms") <= _PAIRED_TERMS), min_similarity
        )
    ).distinct()
    pairs_df = _compute_similarities(
        candidates_df.union(profiles.self_pairs()), vectors_df
    )
    return profiles.text_pairs(
        pairs_df.filter(F.round("similarity", SIMILARITY_DECIMALS) >= threshold)
    )


def find_most_similar(df: DataFrame, key: str, text: str, count: int) -> DataFrame:
    """Return the ``count`` most similar other texts for each ``id``, as ``place``, ``match_id`` and ``similarity``.

    Ties are broken by the lower id. Lists with too few matches are padded with texts of similarity 0.
    """
    profiles, vectors_df, weights_df = _build_inverted_index(df, key, text)
    bounds_df = _compute_lower_bounds(
        materialize(weights_df.select("profile", "term_id", "weight")), count
    )
    unit_vectors_df = vectors_df.selectExpr(
        "profile",
        "terms",
        "dfs",
        "transform(raw, weight -> weight / length) AS weights",
    )
    matches_df = find_top_k_matches(
        unit_vectors_df.join(bounds_df, "profile", "left").fillna(0.0, ["needed"]),
        count,
    )
    pairs_df = matches_df.union(
        _compute_similarities(profiles.self_pairs(), vectors_df)
    )
    return _expand_profile_matches(
        df.select(col(key).alias("id")), profiles, pairs_df, count
    )


def _build_inverted_index(
    df: DataFrame, key: str, text: str
) -> tuple[Profiles, DataFrame, DataFrame]:
    """Return the profiles, their TF-IDF vectors over shared terms with norms, and one normalised posting per term."""
    profiles = Profiles.of(df, key, extract_index_terms(col(text)))
    num_texts = df.count()
    raw_weights = transform(
        "entries", lambda entry: entry.term_count * idf(entry.df, num_texts)
    )
    private_sq_norm = col("private") * idf(lit(1), num_texts) ** 2
    norm = sqrt(
        aggregate("raw", private_sq_norm, lambda acc, weight: acc + weight * weight)
    )
    repartitioned_df = profiles.distinct.repartition(
        get_parallelism(df.sparkSession), "profile"
    )
    tfidf_df = repartitioned_df.select(
        "profile", "entries", "private", raw_weights.alias("raw")
    ).withColumn("length", norm)

    terms_df = tfidf_df.selectExpr(
        "profile",
        "length",
        "size(entries) AS terms",
        "inline(arrays_zip(entries, raw))",
    )
    weights_df = terms_df.selectExpr(
        "profile", "terms", "entries.df", "entries.term_id", "raw / length AS weight"
    )
    vectors_df = tfidf_df.selectExpr(
        "profile", "entries.term_id AS terms", "entries.df AS dfs", "raw", "length"
    )
    return profiles, materialize(vectors_df), weights_df


def _add_suffix_stats(weights: DataFrame) -> DataFrame:
    """Add each posting's suffix norm ``rest`` and, per bucket, the ``length`` and ``mask`` of the terms after it."""
    bucketed_df = weights.selectExpr(
        "*",
        f"pmod(hash(term_id), {_NUM_TERM_BUCKETS}) AS lane",
        "shiftleft(1L, int(pmod(xxhash64(term_id), 64))) AS bit",
    )
    window_template = "OVER (PARTITION BY profile ORDER BY df DESC, term_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    suffix_exprs = [
        f"sqrt(sum(weight * weight) {window_template.format('CURRENT ROW')}) AS rest"
    ]
    for bucket in range(_NUM_TERM_BUCKETS):
        exclusive_window = window_template.format("1 PRECEDING")
        suffix_exprs.append(
            f"sqrt(sum(IF(lane = {bucket}, weight * weight, 0)) {exclusive_window}) AS length{bucket}"
        )
        suffix_exprs.append(
            f"bit_or(IF(lane = {bucket}, bit, 0)) {exclusive_window} AS mask{bucket}"
        )
    return bucketed_df.selectExpr(*weights.columns, *suffix_exprs)


def _find_two_term_candidates(postings_df: DataFrame, needed: float) -> DataFrame:
    """Return the pairs that may reach similarity ``needed``, based on the upper bound at their two rarest shared terms."""
    entries = sort_array(collect_list(struct("df", "term_id", "weight", "rest"))).alias(
        "entries"
    )
    first_terms_df = (
        postings_df.groupBy("profile")
        .agg(entries)
        .selectExpr("*", "posexplode(entries) AS (at, one)")
    )
    term_pairs_df = first_terms_df.filter(col("one.rest") >= needed).selectExpr(
        "profile", "one", "explode(slice(entries, at + 2, size(entries))) AS two"
    )
    signatures_df = materialize(
        term_pairs_df.filter(hypot("one.weight", "two.rest") >= needed).selectExpr(
            "profile",
            "xxhash64(one.term_id, two.term_id) AS signature",
            "one.weight",
            "two.rest",
        )
    )
    joined_df = many_to_many_join(
        signatures_df,
        rename_for_self_join(signatures_df, "signature"),
        ["signature"],
        spread_by="profile",
    )
    candidates_df = joined_df.filter(
        f"profile < other AND weight * other_weight + rest * other_rest >= {needed}D"
    )
    return candidates_df.select("profile", "other")


def _compute_lower_bounds(postings_df: DataFrame, count: int) -> DataFrame:
    """Return a lower bound on each profile's ``count``-th highest similarity, omitting profiles with too few matches."""
    top_postings_df = get_top_n_per_group(
        postings_df,
        ["term_id"],
        [desc("weight"), "profile"],
        max(_SEEDS_PER_TERM, count + 1),
    )
    seeds_df = top_postings_df.selectExpr(
        "term_id", "profile AS other", "weight AS other_weight"
    )
    joined_df = lookup_join(
        postings_df, seeds_df, "term_id", spread_by="profile"
    ).filter("profile != other")
    grouped_pairs = joined_df.repartition(
        get_parallelism(postings_df.sparkSession), "profile"
    ).groupBy("profile", "other")
    ranked_df = get_top_n_per_group(
        grouped_pairs.agg(expr("sum(weight * other_weight) AS low")),
        ["profile"],
        [desc("low")],
        count,
    )
    return ranked_df.filter(col("place") == count).select(
        "profile", (col("low") - SIMILARITY_TOLERANCE).alias("needed")
    )


def _find_candidate_pairs(
    probes_df: DataFrame, postings_df: DataFrame, pair_filter: str
) -> DataFrame:
    """Return the pairs that may reach the probe's ``needed`` similarity, based on the bound at their rarest shared term."""

    def level_sql(suffix_norm: str) -> str:
        return f"IF(df > {_COMMON_TERM_DOC_FREQ}, least(int({suffix_norm} * {_LEVELS}), {_LEVELS - 1}), 0)"

    explode_levels_sql = (
        f"explode(sequence({level_sql('needed / rest')}, {level_sql('1')})) AS level"
    )
    probe_side_df = probes_df.filter("rest >= needed").selectExpr(
        "*", explode_levels_sql
    )
    index_side_df = rename_for_self_join(
        postings_df.selectExpr("*", f"{level_sql('rest')} AS level"), "term_id", "level"
    )
    bucket_bounds = [
        f"IF((mask{bucket} & other_mask{bucket}) != 0, length{bucket} * other_length{bucket}, 0)"
        for bucket in range(_NUM_TERM_BUCKETS)
    ]
    joined_df = many_to_many_join(
        probe_side_df, index_side_df, ["term_id", "level"], spread_by="profile"
    )
    candidates_df = joined_df.filter(
        f"{pair_filter} AND weight * other_weight + {' + '.join(bucket_bounds)} >= needed"
    )
    pair_columns = ["profile", "other"]
    return (
        candidates_df.select(*pair_columns)
        .repartition(get_parallelism(probes_df.sparkSession), *pair_columns)
        .distinct()
    )


def _compute_similarities(pairs_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Compute each pair's exact cosine similarity. Two texts with the same profile share all but their private terms."""
    product_sql = "raw[array_position(terms, term) - 1] * other_raw[array_position(other_terms, term) - 1]"
    dot_product_sql = f"aggregate(array_intersect(terms, other_terms), 0D, (total, term) -> total + {product_sql})"
    cosine_sql = f"least({dot_product_sql} / (length * other_length), 1) AS similarity"
    return materialize(
        with_both_sides(pairs_df, vectors_df).selectExpr("profile", "other", cosine_sql)
    )


def _expand_profile_matches(
    ids_df: DataFrame, profiles: Profiles, pairs_df: DataFrame, count: int
) -> DataFrame:
    """Expand profile-level matches into the top ``count`` matches for each text.

    A profile's shortlist holds one extra entry because it may include the text itself.
    """
    shortlist_size = count + 1
    members_df = profiles.members.selectExpr("profile AS other", "id AS match_id")
    first_members_df = get_top_n_per_group(
        members_df, ["other"], ["match_id"], shortlist_size
    ).drop("place")
    ranked_df = (
        pairs_df.withColumn("rank", -F.round("similarity", SIMILARITY_DECIMALS))
        .filter("rank < 0")
        .join(first_members_df, "other")
    )
    shortlists_df = (
        get_top_n_per_group(
            ranked_df, ["profile"], ["rank", "match_id"], shortlist_size
        )
        .groupBy("profile")
        .agg(
            sort_array(collect_list(struct("rank", "match_id", "similarity"))).alias(
                "shortlist"
            )
        )
    )
    shortlist_type = shortlists_df.schema["shortlist"].dataType.simpleString()
    lowest_id_entries = [
        {"rank": 0.0, "match_id": row.id, "similarity": 0.0}
        for row in ids_df.orderBy("id").take(shortlist_size)
    ]
    text_shortlists_df = ids_df.join(
        lookup_join(profiles.members, shortlists_df, "profile", spread_by="id"),
        "id",
        "left",
    )
    matches = coalesce("shortlist", array_literal([], shortlist_type))
    padding = F.filter(
        array_literal(lowest_id_entries, shortlist_type),
        lambda entry: ~array_contains(matches["match_id"], entry.match_id),
    )
    non_self_matches = F.filter(
        concat(matches, padding), lambda entry: entry.match_id != col("id")
    )
    exploded_df = text_shortlists_df.select(
        "id", posexplode(F.slice(non_self_matches, 1, count)).alias("at", "entry")
    )
    return exploded_df.selectExpr(
        "id", "at + 1 AS place", "entry.match_id", "entry.similarity"
    )
