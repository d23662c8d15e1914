"""Queries that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, lpad, sha2

from tabrisk.llm.byte_bpe import BytePairCodec
from tabrisk.llm.count_models import score_texts
from tabrisk.llm.decontamination import find_contamination, split_questions_and_answers
from tabrisk.llm.fuzzy_lines import remove_near_duplicate_lines
from tabrisk.llm.ppm import train_ppm
from tabrisk.llm.projected_search import ProjectedIndex
from tabrisk.llm.quality import QualityModel, score_quality, train_quality_model
from tabrisk.llm.simhash import find_near_duplicate_groups
from tabrisk.llm.text_density import extract_main_text
from tabrisk.llm.token_files import read_token_files, write_token_files
from tabrisk.llm.unigram import train_unigram
from tabrisk.llm.unit_dedup import remove_duplicate_units
from tabrisk.llm.vocabularies import vocabulary_path
from tabrisk.runtime import new_run_dir, repartition_if_needed
from tabrisk.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to Simple-8b token files, then read back each document's offset, token count and checksum."""
    output_dir = new_run_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(TOKENIZER_FILE),
        output_dir,
    )
    tokens = read_token_files(spark, output_dir, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a word unigram baseline, both trained on a 90% split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 10)
    baseline = train_unigram(docs.filter(~is_held_out))
    model = train_ppm(docs.filter(~is_held_out))
    return score_texts(docs, [baseline, model]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.scorer.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("-score * log2(10) / n_symbols").alias("bits_per_byte"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using composite text density."""
    return extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the original offsets of the removed spans."""
    return remove_duplicate_units(_read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document and report what was removed."""
    return remove_near_duplicate_lines(_read_documents(spark, data_dir))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark table and split it into questions and answers."""
    return split_questions_and_answers(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    return find_contamination(
        _read_documents(spark, data_dir), load_benchmark_items(spark, data_dir)
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model for ``docs`` on the labels in ``data_dir``, holding out 25% of them."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a Bradley-Terry model."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, build_quality_model(spark, docs, data_dir), pass_mark=0.7
    )
    prediction = col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", prediction, "strength"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning checksums of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(RANK_FILE))
    encoded = codec.encode(
        _read_documents(spark, data_dir), as_bytes=True, round_trip=True
    )
    checksums = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *checksums)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ProjectedIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), count=20
    )
