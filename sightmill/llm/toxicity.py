"""Toxicity scoring with weak supervision.

Cheap labeling functions vote on every document. A label model estimates their accuracies and
correlations from the votes across the corpus, and assigns each document a probability of being
toxic. A linear classifier is then trained on those probabilities; it also uses individual terms
as features, so it generalizes beyond the lexicons.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from sightmill.common.joins import LookupTable
from sightmill.common.sizing import collect_bounded, create_small_df
from sightmill.llm.batches import add_arrow_columns
from sightmill.llm.factorisation import FactorisationMachine
from sightmill.llm.label_model import LabelModel
from sightmill.llm.sparse import (
    SparseRows,
    collect_features,
    build_label_lookup,
    build_sample_filter,
)
from sightmill.llm.tables import store
from sightmill.llm.voters import (
    LEXICONS,
    PATTERNS,
    Lexicon,
    LabelingFunctionSet,
    HashedTerms,
    learn_lexicons,
)
from sightmill.llm.words import sanitize_text

N_TERM_BUCKETS = 2**18
MAX_TRAINING_ROWS = 8_000
MAX_VOTE_PATTERNS = 2**18


@dataclass(frozen=True)
class ToxicityClassifier:
    """Labeling functions, their fitted label model, and the linear model used for scoring."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    linear_model: FactorisationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lexicons: Mapping[str, Iterable[str]] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Fit on ``docs``, with optional ``labels`` (``doc_id``, ``label``) for a subset.

        Labels are used to learn additional lexicons and to anchor the label model. Null labels are
        ignored; an id with multiple labels is toxic if at least half are toxic. Lexicons, votes and
        the label model use all rows. The linear model is fitted on at most ``max_training_rows``
        distinct rows sampled by hash, half from each predicted class and reweighted to match the
        corpus. If ``docs`` is empty, every score is 0.5.
        """
        spark = docs.sparkSession
        if labels is None:
            labels = create_small_df(spark, [], "doc_id bigint, label double")
        texts_df = docs.select("doc_id", sanitize_text().alias("text"))
        texts_df = texts_df.withColumn("lot", xxhash64("doc_id", "text"))
        label_lookup = build_label_lookup(labels)
        static_lexicons = {
            name: Lexicon.of_words(words) for name, words in lexicons.items()
        }
        labeling_fns = LabelingFunctionSet(
            learn_lexicons(label_lookup.attach_unique(texts_df)) | static_lexicons,
            patterns,
        )

        label_model, votes_df = _fit_label_model(
            store(_apply_labeling_functions(texts_df, label_lookup, labeling_fns)),
            labeling_fns,
        )
        sample_df = _sample_balanced(votes_df, max_training_rows)
        features, targets, sample_weights = collect_features(
            texts_df.join(broadcast(sample_df), "lot"),
            partial(_extract_features, labeling_fns),
            ["text"],
            col("posterior"),
            col("importance"),
        )
        n_features = 1 + len(labeling_fns.names) + N_TERM_BUCKETS
        linear_model = FactorisationMachine.fit(
            features, targets, n_features, 0, sample_weights
        )
        return cls(labeling_fns, label_model, linear_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability that the full ``text`` is toxic.

        Only ``text`` is read, and null is treated as empty. Rows are scored independently without
        a shuffle, so duplicates are preserved and get the same score.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {
                "score": self.linear_model.probabilities(
                    _extract_features(self.panel, batch)
                )
            }

        return add_arrow_columns(
            docs, score_batch, "score double", text=sanitize_text()
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input columns."""
        scored_df = self.score(docs.select("text", struct("*").alias("row")))
        return scored_df.filter(col("score") < threshold).select("row.*")


def _apply_labeling_functions(
    texts_df: DataFrame, label_lookup: LookupTable, labeling_fns: LabelingFunctionSet
) -> DataFrame:
    """Return each row's sampling key ``lot``, bit-packed ``votes`` and ``label`` (NaN if none)."""

    def compute_votes(batch: pa.RecordBatch) -> dict:
        votes, _ = labeling_fns.vote(batch["text"], HashedTerms.of(batch["text"]))
        return {"votes": [row.tobytes() for row in np.packbits(votes, axis=1)]}

    votes_df = add_arrow_columns(
        texts_df, compute_votes, "votes binary", text=col("text")
    ).drop("text")
    label = coalesce(F.round("label"), lit(np.nan)).alias("label")
    return label_lookup.attach_unique(votes_df, "left").select("lot", "votes", label)


def _fit_label_model(
    votes_df: DataFrame, labeling_fns: LabelingFunctionSet
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on vote pattern counts; return it and ``votes_df`` with ``posterior``."""
    pattern_counts = votes_df.groupBy("votes", "label").agg(count("*").alias("n_docs"))
    pattern_counts = collect_bounded(
        pattern_counts.orderBy("votes", "label"), MAX_VOTE_PATTERNS, "vote patterns"
    )
    n_functions = len(labeling_fns.names)
    bits = np.frombuffer(b"".join(row.votes for row in pattern_counts), np.uint8)
    votes = (
        np.unpackbits(
            bits.reshape(-1, (n_functions + 7) // 8), axis=1, count=n_functions
        )
        == 1
    )
    labels = np.array([row.label for row in pattern_counts], float)
    counts = np.array([row.n_docs for row in pattern_counts], float)
    model = LabelModel.fit(votes, counts, labeling_fns.polarity, labels)
    posteriors = np.where(np.isnan(labels), model.posteriors(votes), labels).tolist()
    posteriors_df = create_small_df(
        votes_df.sparkSession,
        [
            (row.votes, row.label, posterior)
            for row, posterior in zip(pattern_counts, posteriors)
        ],
        "votes binary, label double, posterior double",
    )
    return model, votes_df.join(broadcast(posteriors_df), ["votes", "label"])


def _sample_balanced(votes_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows // 2`` keys per predicted class, with ``importance`` weights."""
    is_toxic = col("posterior") >= 0.5
    class_sizes = votes_df.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    sample_sizes = [min(class_size, max_rows // 2) for class_size in class_sizes]
    toxic_df, clean_df = (
        votes_df.filter(
            in_class & build_sample_filter(votes_df.filter(in_class), sample_size)
        ).withColumn(
            "importance",
            lit(
                class_size * sum(sample_sizes) / max(sample_size * sum(class_sizes), 1)
            ),
        )
        for in_class, class_size, sample_size in zip(
            (is_toxic, ~is_toxic), class_sizes, sample_sizes
        )
    )
    return (
        toxic_df.unionByName(clean_df)
        .select("lot", "posterior", "importance")
        .distinct()
    )


def _extract_features(
    labeling_fns: LabelingFunctionSet, batch: pa.RecordBatch
) -> SparseRows:
    terms = HashedTerms.of(batch["text"])
    _, match_scores = labeling_fns.vote(batch["text"], terms)
    dense = np.column_stack([np.ones(len(batch)), match_scores])
    words = terms.words
    return SparseRows.of(
        dense, words.text_no, terms.hashes["words"][words.codes], N_TERM_BUCKETS
    )
