"""Preprocess raw documents into token ids for training: clean, filter, deduplicate, mix, tokenize.

Each stage writes Parquet to the shared staging directory, and the next stage reads it from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from sightmill.llm import queries
from sightmill.llm.mixing import mix_sources
from sightmill.llm.near_duplicates import drop_near_duplicates
from sightmill.llm.pieces import encode_texts
from sightmill.llm.quality_rules import keep_clean_documents
from sightmill.llm.tables import read_corpus_table
from sightmill.storage import new_staging_path, replace_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are null, short, repetitive or mostly bad lines."""
    cleaned_df = keep_clean_documents(docs.select(DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents using a classifier trained on ``docs`` and the ``labels`` table.

    Null text is treated as empty, and duplicate rows get the same prediction.
    """
    return queries.fit_toxicity(docs, sf_dir).drop_toxic(docs.select(DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact and near duplicates.

    Texts without words never match other documents. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the target source weights.

    A null source is treated as a separate source. Texts without words are excluded.
    """
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS), queries.mix_weights, **queries.MIX_OPTIONS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and the EOS id, treating null as empty."""
    encoded_df = encode_texts(
        docs.select(DOCUMENT_COLUMNS), queries.get_sentencepiece_model_path()
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage ignores columns outside the ``documents`` schema and returns no rows on empty input.
    """
    staging_dir = new_staging_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs
