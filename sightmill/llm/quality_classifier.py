"""A quality classifier: a factorisation machine over hashed word, structural and metadata features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, xxhash64

from sightmill.llm.batches import add_arrow_columns
from sightmill.llm.factorisation import FactorisationMachine
from sightmill.llm.sparse import (
    SparseRows,
    collect_features,
    build_label_lookup,
    build_sample_filter,
)
from sightmill.llm.words import TokenizedBatch, extend_hashes, sanitize_text

N_WORD_BUCKETS = 2**16
MAX_TRAINING_ROWS = 10_000

_N_STRUCTURAL_FEATURES = 15


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the numeric metadata columns it uses in addition to ``text``."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata_cols: Sequence[str] = (),
        rank: int = 4,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

        Samples at most ``max_training_rows`` documents by a hash of their ids. Null labels are
        ignored, multiple labels for an id are averaged, and documents are deduplicated by id.
        Without labelled documents every score is 0.5.
        """
        inputs = _build_input_columns(metadata_cols)
        columns = [column.alias(name) for name, column in inputs.items()]
        labelled_df = build_label_lookup(labels).attach_unique(
            docs.select("doc_id", *columns)
        )
        labelled_df = labelled_df.withColumn("lot", xxhash64("doc_id"))
        sample_df = labelled_df.filter(
            build_sample_filter(labelled_df, max_training_rows)
        )
        features, targets = collect_features(
            sample_df, _extract_features, list(inputs), col("label")
        )
        n_features = _N_STRUCTURAL_FEATURES + len(metadata_cols) + N_WORD_BUCKETS
        return cls(
            FactorisationMachine.fit(features, targets, n_features, rank),
            tuple(metadata_cols),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability of label 1, computed from the full text.

        Null text is treated as empty, and null or non-finite metadata as 0.
        Rows are scored independently, in time linear in their word count, with no shuffle.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {"score": self.machine.probabilities(_extract_features(batch))}

        return add_arrow_columns(
            docs, score_batch, "score double", **_build_input_columns(self.metadata)
        )


def _build_input_columns(metadata_cols: Sequence[str]) -> dict[str, Column]:
    values = array(*(col(name).cast("double") for name in metadata_cols))
    return {"text": sanitize_text(), "metadata": values.cast("array<double>")}


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    words = TokenizedBatch.split(batch["text"])
    metadata = (
        batch["metadata"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
    )
    metadata = np.nan_to_num(metadata, posinf=0, neginf=0)
    dense = np.hstack(
        [_extract_structural_features(batch["text"], words), np.arcsinh(metadata) / 10]
    )
    return SparseRows.of(dense, words.text_no, words.hashes, N_WORD_BUCKETS)


def _extract_structural_features(texts: pa.Array, words: TokenizedBatch) -> np.ndarray:
    """Return a bias term, log word count, and word shape, repetition and newline ratios."""
    vocabulary = words.vocabulary
    hashes = words.hashes
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    n_punctuation = pc.subtract(
        pc.binary_length(vocabulary), pc.binary_length(stripped)
    )
    shape_masks = [
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.invert(pc.utf8_is_alpha(stripped)),
        pc.equal(pc.binary_length(stripped), 0),
        pc.less(pc.utf8_length(stripped), 4),
        pc.greater(pc.utf8_length(stripped), 20),
        pc.greater(n_punctuation, 1),
        pc.ends_with(vocabulary, "."),
        pc.ends_with(vocabulary, ","),
    ]
    counts = [words.count_where(np.asarray(mask)[words.codes]) for mask in shape_masks]
    bigram_ends = np.flatnonzero(np.diff(words.text_no) == 0) + 1
    bigram_hashes = extend_hashes(hashes[bigram_ends - 1], hashes[bigram_ends])
    counts += [
        words.count_where(bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]]),
        _count_duplicates(hashes, words.text_no, words.n_texts),
        _count_duplicates(bigram_hashes, words.text_no[bigram_ends], words.n_texts),
        np.minimum(pc.count_substring(texts, "\n").to_numpy(), words.lengths),
    ]
    ratios = np.array(counts) / np.maximum(words.lengths, 1)
    return np.vstack(
        [np.ones(words.n_texts), np.log1p(words.lengths) / 10, 2 * ratios]
    ).T


def _count_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(
        text_indices.astype(np.int64) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
