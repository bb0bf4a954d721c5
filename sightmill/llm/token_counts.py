"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

The corpus is tokenized once. Totals, quantiles and context-limit statistics are then derived
from the histogram and its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    when,
    zeroifnull,
)

from sightmill.llm.batches import add_arrow_columns
from sightmill.llm.pieces import load_codec
from sightmill.llm.tables import store
from sightmill.llm.words import sanitize_text

# Suffix sums are partitioned into length buckets of this width. Lengths are below 2**31, so there
# are at most 2**19 buckets regardless of corpus size.
_LENGTH_BUCKET_WIDTH = 4096


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``: the token count of the full ``text``, without special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Hugging Face ``tokenizers`` ``.json``
    file. Null and empty texts have zero tokens.
    """
    count_fn = {".model": _count_sentencepiece_tokens, ".json": _count_hf_tokens}.get(
        Path(tokenizer_file).suffix
    )
    if count_fn is None:
        raise ValueError(f"expected a .model or .json tokenizer, not {tokenizer_file}")
    tokenizer_bytes = Path(tokenizer_file).read_bytes()

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        return {"n_tokens": count_fn(tokenizer_bytes, batch["text"])}

    return add_arrow_columns(
        docs, count_batch_tokens, "n_tokens bigint", text=sanitize_text()
    )


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with these statistics:

    - ``n_docs``: the number of documents of that length;
    - ``docs_at_least``, ``tokens_at_least``: document and token counts at that length or longer;
    - ``total_docs``, ``total_tokens``: corpus totals;
    - ``quantile``: the fraction of documents of that length or shorter;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.

    Duplicate rows are counted, and a null text has length 0. Empty input returns no rows.
    Only ``text`` is read.
    """
    length = col("n_tokens")
    token_counts_df = count_tokens(docs.select("text"), tokenizer_file)
    histogram_df = store(
        token_counts_df.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    ).withColumns(
        {"band": floor(length / _LENGTH_BUCKET_WIDTH), "tokens": length * col("n_docs")}
    )
    bucket_window = Window.orderBy(desc("band"))
    higher_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum(F.sum("n_docs"))
    token_sum = F.sum(F.sum("tokens"))
    bucket_totals_df = histogram_df.groupBy("band").agg(
        zeroifnull(doc_sum.over(higher_buckets)).alias("docs_above"),
        zeroifnull(token_sum.over(higher_buckets)).alias("tokens_above"),
        doc_sum.over(all_buckets).alias("total_docs"),
        token_sum.over(all_buckets).alias("total_tokens"),
    )
    suffix_window = Window.partitionBy("band").orderBy(length.desc())
    suffix_sums_df = histogram_df.join(broadcast(bucket_totals_df), "band").select(
        "n_tokens",
        "n_docs",
        (col("docs_above") + F.sum("n_docs").over(suffix_window)).alias(
            "docs_at_least"
        ),
        (col("tokens_above") + F.sum("tokens").over(suffix_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums_df.select(
        "*",
        (_docs_at_most() / col("total_docs")).alias("quantile"),
        (col("total_tokens") - _tokens_over_limit(length)).alias("truncated_tokens"),
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute the effect of truncating documents to each ``context_limit``.

    ``truncated_docs`` counts documents over the limit; ``truncated_tokens`` counts the tokens
    remaining. Both come from the suffix sums at the smallest length above the limit.
    """
    limit = col("context_limit")
    length_over_limit = when(col("n_tokens") > limit, col("n_tokens"))
    dropped_tokens = zeroifnull(min_by(_tokens_over_limit(limit), length_over_limit))
    exploded_limits = explode(lit(list(limits)).cast("array<bigint>"))
    return (
        histogram_df.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            zeroifnull(min_by("docs_at_least", length_over_limit)).alias(
                "truncated_docs"
            ),
            (F.max("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        )
    )


def length_quantiles(histogram_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative frequency reaches each ``share``."""
    exact_quantiles = lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(13,12)>"
    )
    return (
        histogram_df.withColumn("share", explode(exact_quantiles))
        .filter(_docs_at_most() >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _docs_at_most() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")


def _tokens_over_limit(limit: Column) -> Column:
    return col("tokens_at_least") - limit * col("docs_at_least")


def _count_sentencepiece_tokens(model: bytes, texts: pa.Array) -> pa.Array:
    return pc.list_value_length(load_codec(model).encode(texts, add_end=False)).cast(
        pa.int64()
    )


def _count_hf_tokens(tokenizer_json: bytes, texts: pa.Array) -> list[int]:
    tokenizer = _load_hf_tokenizer(tokenizer_json)
    return [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


@lru_cache(maxsize=1)
def _load_hf_tokenizer(tokenizer_json: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer
