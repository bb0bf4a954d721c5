"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
)

# Odd multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(F.split(text, " "), "")


@dataclass(frozen=True)
class TokenizedBatch:
    """Tokenized texts, dictionary-encoded as ``codes`` into a per-batch ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts`` into words. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).filter(is_word)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx.to_numpy(),
            len(texts),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.text_no, minlength=self.n_texts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, in input order."""
        return hash_strings(self.vocabulary)[self.codes]

    def count_where(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an index array."""
        return np.bincount(self.text_no[selection], minlength=self.n_texts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one item to each sequence."""
    mixed = prefix_hashes * _GOLDEN_RATIO_64 + items
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
