"""General-purpose column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod, when, xxhash64

DEFAULT_SEED = 42

_UNIFORM_RESOLUTION = 2**53


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value, data_type: str) -> Column:
    """Build one literal from a nested value; ``F.lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def hash_randint(limit: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random integer in ``[0, limit)`` determined only by the seed and keys.

    Unlike ``rand()``, it is stable across row ordering, partitioning and recomputation.
    """
    return pmod(xxhash64(lit(seed), *keys), lit(limit))


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random double in [0, 1); see :func:`hash_randint`."""
    return hash_randint(_UNIFORM_RESOLUTION, seed, *keys) / float(_UNIFORM_RESOLUTION)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows of a group that match ``condition``; 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
