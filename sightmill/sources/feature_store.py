"""Parquet feature store for labelled vectors, partitioned by class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
)

from sightmill.sources.upsert_table import UpsertTable
from sightmill.storage import replace_table

CLASS_KEY = "class_key"


def class_key(label: Column | str = "label") -> Column:
    """Build a class's partition key from a readable slug and a hash of the exact label.

    Raw labels are unsafe as partition values: ``Door`` and ``door`` collide on case-insensitive
    file systems, an empty label is read back as null, and ``01`` is inferred as a number.
    """
    slug = lower(substring(regexp_replace(label, "[^A-Za-z0-9]+", "_"), 1, 32))
    return concat(slug, lit("_"), substring(sha2(label, 256), 1, 16)).alias(CLASS_KEY)


def write_feature_store(vectors: DataFrame, path: str) -> DataFrame:
    """Overwrite the store with labelled vectors and return them read back from storage.

    Each task writes its own file per class. There is no shuffle, so large classes cause no skew.
    """
    stored_vectors = replace_table(vectors.select("*", class_key()), path, CLASS_KEY)
    return stored_vectors.select(*vectors.columns)


def read_feature_store(
    spark: SparkSession,
    path: str,
    label: str | None = None,
    schema_ddl: str | None = None,
) -> DataFrame:
    """Read the store with all upserts applied, pruning to the partition of ``label`` if given.

    ``schema_ddl`` declares the schema, which cannot be inferred from an empty store.
    """
    vectors = get_store_upsert_table(spark, path, schema_ddl).read()
    if label is not None:
        vectors = vectors.filter(
            (col(CLASS_KEY) == class_key(lit(label))) & (col("label") == label)
        )
    return vectors.drop(CLASS_KEY)


def get_store_upsert_table(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> UpsertTable:
    """Return the store as an upsert table keyed by ``path``. A rebuild discards the upserts."""
    reader = (
        spark.read.schema(f"{schema_ddl}, {CLASS_KEY} string")
        if schema_ddl
        else spark.read
    )
    base = reader.parquet(path)
    upsert_dir = f"{path}/_refreshes"
    return UpsertTable(
        spark, upsert_dir, base.schema.toDDL(), ["path"], base, [CLASS_KEY]
    )
