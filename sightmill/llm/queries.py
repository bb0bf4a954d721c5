"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from sightmill.llm.language_model import score_texts
from sightmill.llm.main_text import extract_main_text
from sightmill.llm.mixing import Source, plan_mix
from sightmill.llm.near_duplicates import find_near_duplicates
from sightmill.llm.pieces import encode_texts
from sightmill.llm.quality_classifier import QualityClassifier
from sightmill.llm.quality_rules import apply_quality_rules
from sightmill.llm.tables import read_corpus_table
from sightmill.llm.token_counts import length_histogram
from sightmill.llm.top_k import quantize, top_k_search
from sightmill.llm.toxicity import ToxicityClassifier

PIECE_MODEL = "piece_bpe_32k.model"
# The default mix is 1.5 times the corpus size, with at most two copies of each document.
MIX_OPTIONS = {"budget_share": 1.5, "max_copies": 2}
# Each model's held-out evaluation fold, as (fold, n_folds).
TOXICITY_FOLD = (0, 5)
LANGUAGE_MODEL_FOLD = (2, 7)
QUALITY_FOLD = (1, 3)


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the default SentencePiece model's path in ``tokenizer_dir``, or else ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def mix_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the default mix weights to ``sources``, cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle([5, 2, 1])))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` string, modulo ``n_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on ``docs``, excluding the labels of the held-out fold."""
    labels = _load_training_labels(
        docs.sparkSession, data_dir, "toxic", in_fold(*TOXICITY_FOLD)
    )
    return ToxicityClassifier.fit(docs, labels)


def add_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Add token ``ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    encoded_df = encode_texts(
        docs, get_sentencepiece_model_path(), add_end=True, decode_again=True
    )
    return encoded_df.withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, and how much a context window of that length retains."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"), get_sentencepiece_model_path()
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, hashing both results to compare with other tokenizers."""
    digests = add_round_trip_digests(read_corpus_table(spark, data_dir, "documents"))
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity(docs, data_dir).score(docs), in_fold(*TOXICITY_FOLD)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_texts(docs, is_training=~in_fold(*LANGUAGE_MODEL_FOLD))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality; ``n_chars`` is the only metadata."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_FOLD)
    labels = _load_training_labels(spark, data_dir, "quality", is_held_out)
    return _select_predictions(
        QualityClassifier.fit(docs, labels, ["n_chars"]).score(docs), is_held_out
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the default mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    plan_df = plan_mix(docs, mix_weights, keep_columns=False, **MIX_OPTIONS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "rate"
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
