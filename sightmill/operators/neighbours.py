"""Nearest-neighbour search over samples, for checking labels and features without a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from sightmill.common.joins import LookupTable
from sightmill.common.ordering import top_n_per_group
from sightmill.functions.packed import pack_features
from sightmill.operators.search import DEFAULT_RECALL, CellIndex, exact_search
from sightmill.operators.similarity import get_first_sample_per_class
from sightmill.storage import materialize


def find_most_similar_to_examples(samples: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact ``k`` nearest other usable samples for the first sample of each class."""
    examples = get_first_sample_per_class(samples.filter(col("label").isNotNull()))
    queries = examples.withColumnRenamed("sample_id", "query_id")
    matches = exact_search(queries, _as_corpus(samples), k + 1).filter(
        "match_id != query_id"
    )
    ranked = top_n_per_group(
        matches.drop("rank"), ["query_id"], [desc("cosine"), "match_id"], k
    )
    example_id = col("query_id").alias("example_id")
    return ranked.select(
        "label", example_id, "rank", "match_id", "match_label", "cosine"
    )


def find_nearest_neighbours(
    samples: DataFrame, k: int = 5, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each usable sample, excluding itself.

    Vectors are deduplicated before the search, and duplicates share the same result. Keeping the
    ``k + 1`` lowest sample ids per vector is sufficient regardless of the number of duplicates.
    """
    samples = samples.select("sample_id", "label", "features", _vector_hash())
    sample_struct = struct(col("sample_id").alias("id"), "label")
    distinct_vectors = materialize(
        top_n_per_group(pack_features(samples), ["fingerprint"], ["sample_id"], k + 1)
        .groupBy("fingerprint")
        .agg(
            F.min("sample_id").alias("id"),
            first("features").alias("features"),
            collect_list(sample_struct).alias("copies"),
        )
    )
    queries = distinct_vectors.select(
        col("id").alias("query_id"), "fingerprint", "features"
    )
    corpus = distinct_vectors.select(col("id").alias("match_id"), "copies", "features")
    matches = (
        CellIndex(corpus, recall).search(queries, k + 1).select("*", inline("copies"))
    )

    candidate = struct((-col("cosine")).alias("order"), "id", "label", "cosine")
    closest = F.slice(sort_array(collect_list(candidate)), 1, k + 1).alias("closest")
    top_matches = (
        matches.groupBy("query_id", "fingerprint").agg(closest).drop("query_id")
    )
    neighbours = F.slice(
        F.filter("closest", lambda match: match.id != col("sample_id")), 1, k
    )
    return (
        LookupTable(top_matches, "fingerprint")
        .attach(materialize(samples.drop("features")))
        .select("sample_id", "label", posexplode(neighbours).alias("place", "other"))
        .select(
            "sample_id",
            "label",
            (col("place") + 1).alias("rank"),
            col("other.id").alias("neighbour_id"),
            col("other.label").alias("neighbour_label"),
            "other.cosine",
        )
    )


def match_to_samples(
    vectors: DataFrame, key: str, samples: DataFrame, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return the approximate nearest sample for each vector, or nulls if ``samples`` is empty."""
    queries = materialize(
        pack_features(vectors.select(col(key).alias("query_id"), "features"))
    )
    samples = pack_features(
        samples.select("sample_id", "label", "features", _vector_hash())
    )
    deduplicated = top_n_per_group(samples, ["fingerprint"], ["sample_id"], 1)
    matches = CellIndex(materialize(_as_corpus(deduplicated)), recall).search(
        queries, 1
    )
    joined = queries.select("query_id").join(matches, "query_id", "left")
    return joined.select(
        col("query_id").alias(key), "match_id", "match_label", "cosine"
    )


def _as_corpus(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "sample_id AS match_id", "label AS match_label", "features"
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``features``; 64 bits would collide across billions of vectors."""
    hashes = (xxhash64(lit(salt), "features").alias(salt) for salt in ("high", "low"))
    return struct(*hashes).alias("fingerprint")
