"""Text processing and content-based recommendation on the film catalogue."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tabrisk.functions.text import STOP_WORDS, content_words
from tabrisk.operators import cosine, set_similarity
from tabrisk.operators.joins import lookup_join
from tabrisk.operators.terms import compute_tfidf
from tabrisk.runtime import materialize
from tabrisk.sources.tables import read_table


def clean_tokens(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Tokenise each description into lowercase words, removing punctuation and stop words."""
    tokens = content_words(col("description"), stop_words).alias("tokens")
    return (
        read_table(spark, data_dir, "films")
        .select("film_id", tokens)
        .withColumn("token_count", size("tokens"))
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights of the descriptions, one row per film and term."""
    return compute_tfidf(read_table(spark, data_dir, "films"), "film_id", "description")


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film pairs whose description token sets have a Jaccard similarity of at least 0.6."""
    pairs_df = set_similarity.find_jaccard_pairs(
        read_table(spark, data_dir, "films"), "film_id", "description", Fraction(3, 5)
    )
    return pairs_df.withColumnsRenamed({"id_a": "film_a", "id_b": "film_b"})


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film pairs whose descriptions have a TF-IDF cosine similarity of at least 0.5."""
    pairs_df = cosine.find_cosine_pairs(
        read_table(spark, data_dir, "films"), "film_id", "description", 0.5
    )
    return pairs_df.withColumnsRenamed({"id_a": "film_a", "id_b": "film_b"})


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three recommendations for each film, ranked by cosine similarity of the descriptions."""
    films_df = read_table(spark, data_dir, "films")
    matches_df = materialize(
        cosine.find_most_similar(films_df, "film_id", "description", 3)
    )
    recommendations_df = lookup_join(
        matches_df,
        films_df.selectExpr("film_id AS match_id", "title"),
        "match_id",
        spread_by="id",
    )
    return recommendations_df.selectExpr(
        "id AS film_id",
        "place",
        "match_id AS recommended_id",
        "title AS recommended_title",
        "similarity",
    )
