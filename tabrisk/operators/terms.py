"""Term counts, TF-IDF weights and the deduplicated document profiles used by the similarity joins."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    log,
    monotonically_increasing_id,
    sqrt,
)

from tabrisk.functions.text import extract_index_terms
from tabrisk.operators.joins import lookup_join, many_to_many_join
from tabrisk.runtime import materialize_and_count, materialize, get_parallelism


def count_terms(docs: DataFrame, id_col: str, terms: Column) -> DataFrame:
    """Return one row per document ``id`` and ``term``, with ``term_count``, ``df`` and a unique ``term_id``.

    ``df`` is the term's document frequency. Documents are shuffled once, before tokenization, and frequent terms are
    salted in the join that adds ``df``.
    """
    tokenized = docs.repartition(get_parallelism(docs.sparkSession), id_col).select(
        col(id_col).alias("id"), terms.alias("terms")
    )
    occurrences = tokenized.select("id", explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )
    counts = materialize(
        occurrences.groupBy("id", "term").agg(count("*").alias("term_count"))
    )
    vocabulary = counts.groupBy("term").agg(count("*").alias("df"))
    indexed_vocabulary = vocabulary.sortWithinPartitions("term").withColumn(
        "term_id", monotonically_increasing_id()
    )
    return lookup_join(counts, materialize(indexed_vocabulary), "term", spread_by="id")


def idf(doc_freq: Column, num_docs: int) -> Column:
    """Return the smoothed inverse document frequency of a term found in ``doc_freq`` of ``num_docs`` documents."""
    return 1 + log((1 + num_docs) / (1 + doc_freq))


def compute_tfidf(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the TF-IDF ``weight`` of every term in every document, L2-normalised per document."""
    raw_weight = col("term_count") * idf(col("df"), docs.count())
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("id")))
    counts = count_terms(docs, id_col, extract_index_terms(col(text_col)))
    return counts.select(
        col("id").alias(id_col),
        "term",
        "term_count",
        "df",
        (raw_weight / l2_norm).alias("weight"),
    )


class Profiles(NamedTuple):
    """Documents deduplicated into profiles. Documents with the same ``entries`` and ``private`` share a profile.

    ``distinct`` has one row per ``profile``, identified by its lowest document id, with the document count in
    ``copies``. ``entries`` lists the terms that also occur in other documents, rarest first, and ``private`` is the sum
    of the squared counts of the remaining terms. ``members`` maps each ``id`` with at least one term to its profile.
    """

    distinct: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_col: str, terms: Column) -> "Profiles":
        doc_vectors = count_terms(docs, id_col, terms).groupBy("id")
        doc_vectors = doc_vectors.agg(
            expr(
                "sort_array(collect_list(IF(df > 1, (df, term_id, term_count), NULL))) AS entries"
            ),
            expr("sum(IF(df > 1, 0, term_count * term_count)) AS private"),
        )
        doc_vectors = materialize(
            doc_vectors.selectExpr(
                "*", "unhex(sha2(string((entries, private)), 256)) AS digest"
            )
        )
        distinct = materialize(
            doc_vectors.groupBy("digest", "entries", "private").agg(
                F.min("id").alias("profile"), count("*").alias("copies")
            )
        )
        members = lookup_join(
            doc_vectors.select("id", "digest"),
            distinct.select("digest", "profile"),
            "digest",
            "id",
        )
        return cls(
            distinct.drop("digest"), materialize(members.select("id", "profile"))
        )

    def self_pairs(self) -> DataFrame:
        """Pair each profile that has multiple members with itself, as ``profile`` and ``other``."""
        return self.distinct.filter("copies > 1").selectExpr(
            "profile", "profile AS other"
        )

    def text_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand unordered ``profile``/``other`` pairs, including self-pairs, to document pairs ``id_a`` < ``id_b``."""
        left_expanded = materialize(
            many_to_many_join(self.members, pairs, ["profile"], spread_by="id")
        )
        other_members = self.members.selectExpr("id AS other_id", "profile AS other")
        doc_pairs = many_to_many_join(
            left_expanded, other_members, ["other"], spread_by="id"
        ).filter("profile != other OR id < other_id")
        metric_cols = [
            name for name in pairs.columns if name not in ("profile", "other")
        ]
        return doc_pairs.selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            *metric_cols,
        )


def with_both_sides(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of each pair, prefixing the columns of the ``other`` side with ``other_``.

    Both joins salt skewed keys, that is, profiles that appear in a large number of pairs.
    """
    pairs, pair_count = materialize_and_count(pairs)
    with_other_details = lookup_join(
        pairs,
        rename_for_self_join(details),
        "other",
        spread_by="profile",
        fact_rows=pair_count,
    )
    return lookup_join(
        with_other_details, details, "profile", spread_by="other", fact_rows=pair_count
    )


def rename_for_self_join(df: DataFrame, *join_keys: str) -> DataFrame:
    """Rename ``profile`` to ``other`` and prefix the remaining columns, except ``join_keys``, with ``other_``."""
    renames = {name: f"other_{name}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed(renames | {"profile": "other"})
