"""Cheap, noisy labeling functions for toxicity: static lexicons, regexes and learned lexicons."""

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    greatest,
    least,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from sightmill.llm.batches import rebatch
from sightmill.llm.tables import store
from sightmill.llm.words import TokenizedBatch, hash_strings
from sightmill.session import prepare_workers

# Common abusive terms in English. Lexicons for other languages are learned or passed in.
LEXICONS = {
    "name_calling": (
        "buffoon clown coward creep cretin dimwit dunce fool freak halfwit idiot idiots imbecile"
        " jerk loser losers moron morons nitwit"
    ).split(),
    "contempt": (
        "brainless contemptible despicable disgusting dumb idiotic loathsome moronic pathetic"
        " repulsive stupid ugly vile worthless"
    ).split(),
    "dehumanising": (
        "filth garbage maggot parasite scum scumbag subhuman swine trash vermin"
    ).split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit wanker".split(),
}
PATTERNS = {
    "personal_attack": (
        r"(?i)\byou(?:'re| are)?(?: (?:a|an|such|so|just|complete|total))*"
        r" (?:idiot|moron|loser|fool|stupid|dumb|pathetic|worthless|disgusting|useless)"
    ),
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy|strangle) you(?:rself)?|hope you die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[i1]d[i1]0t)\b",
}

STEM_LETTERS = 5
MAX_LEARNED_TERMS = 20_000

_STRIP_CHARS = string.punctuation + "«»“”„‘’…¡¿"
_TERM_KINDS = ("words", "stems")
# (Minimum hits, minimum hits per word) for a lexicon to fire. Learned lexicons need higher
# thresholds because they also contain benign terms.
_BUILTIN_MATCH_THRESHOLD = (1, 0.001)
_LEARNED_MATCH_THRESHOLD = (2, 0.004)
# Distinct contexts are estimated with a 64-bit bitmap, which is unreliable with this many bits set.
_MIN_DISTINCT_CONTEXTS = 32


@dataclass(frozen=True)
class HashedTerms:
    """Full-word and prefix (stem) hashes of a batch's lowercased, punctuation-trimmed words."""

    words: TokenizedBatch
    hashes: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize and hash ``texts``. ``hashes[kind]`` has one hash per vocabulary entry."""
        words = TokenizedBatch.split(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), _STRIP_CHARS
        ).dictionary_encode()
        stems = pc.utf8_slice_codeunits(
            normalized.dictionary, 0, STEM_LETTERS
        ).dictionary_encode()
        hashes = (
            hash_strings(normalized.dictionary),
            ~hash_strings(stems.dictionary)[stems.indices],
        )
        return cls(
            words,
            {
                kind: kind_hashes[normalized.indices]
                for kind, kind_hashes in zip(_TERM_KINDS, hashes)
            },
        )


@dataclass(frozen=True)
class Lexicon:
    """A labeling function that fires when a text contains enough of its terms."""

    kind: str
    hashes: np.ndarray
    min_hits: int
    min_density: float

    @classmethod
    def of_words(cls, words: Iterable[str]) -> Self:
        """Build a lexicon from a curated word list."""
        lowercased = pc.utf8_lower(pa.array(list(words), pa.string()))
        return cls("words", hash_strings(lowercased), *_BUILTIN_MATCH_THRESHOLD)

    def count_hits(self, terms: HashedTerms) -> np.ndarray:
        """Count the words in each text that match the lexicon."""
        in_lexicon = pc.is_in(terms.hashes[self.kind], pa.array(self.hashes))
        return terms.words.count_where(np.asarray(in_lexicon)[terms.words.codes])


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Lexicons and regexes that vote "toxic", plus a "clean" vote when no lexicon fires."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote column order."""
        return [*self.lexicons, *self.patterns, "nothing_listed"]

    @property
    def polarity(self) -> np.ndarray:
        """The class each labeling function votes for: 1 for toxic, 0 for clean."""
        return np.array([1] * (len(self.names) - 1) + [0])

    def vote(
        self, texts: pa.Array, terms: HashedTerms
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean votes and match scores, indexed by text and labeling function."""
        lengths = terms.words.lengths
        votes = []
        match_scores = []
        no_lexicon_fired = np.ones(len(texts), bool)
        for lexicon in self.lexicons.values():
            hits = lexicon.count_hits(terms)
            threshold = np.maximum(lexicon.min_hits, lexicon.min_density * lengths)
            votes.append(hits >= threshold)
            match_scores.append(np.tanh((hits / threshold) ** 2))
            no_lexicon_fired &= ~votes[-1]
        # Few texts match any pattern, so prefilter with one combined regex to avoid most scans.
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        matches_any = np.asarray(pc.match_substring_regex(texts, combined_pattern))
        for pattern in self.patterns.values():
            votes.append(matches_any.copy())
            votes[-1][matches_any] = pc.match_substring_regex(
                texts.filter(matches_any), pattern
            )
        votes.append(no_lexicon_fired)
        return np.transpose(votes), np.transpose(
            match_scores + votes[len(match_scores) :]
        ).astype(float)


def learn_lexicons(
    labeled_df: DataFrame, max_terms: int = MAX_LEARNED_TERMS
) -> dict[str, Lexicon]:
    """Learn lexicons of the words and stems overrepresented in the toxic texts of ``labeled_df``.

    Each term is scored by the log-likelihood ratio of its toxic document rate against the base
    rate over all terms. The "sure" tier uses a significance threshold corrected for the number of
    terms tested; the "likely" tier uses half of it. A term's toxic document count is adjusted by
    the number of distinct words that precede it in those documents: down for duplicates of one
    phrase, up for repeated use in varied contexts.
    """
    prepare_workers(labeled_df.sparkSession)
    schema = "kind int, term bigint, toxic bigint, clean bigint, contexts bigint"
    term_counts_df = store(
        labeled_df.select("text", "label")
        .mapInArrow(_count_terms, schema)
        .groupBy("kind", "term")
        .agg(F.sum("toxic"), F.sum("clean"), bit_count(bit_or("contexts")))
        .toDF("kind", "term", "toxic", "clean", "contexts")
    )
    toxic = col("toxic")
    clean = col("clean")
    contexts = col("contexts")
    n_toxic, n_total, n_tested = term_counts_df.agg(
        F.sum(toxic), F.sum(toxic + clean), count_if(toxic + clean > 2)
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_total or 0) + 2)
    llr_threshold = math.log(n_tested + 2)

    adjusted_count = least(contexts, sqrt(toxic * contexts))
    support = when(contexts < _MIN_DISTINCT_CONTEXTS, adjusted_count).otherwise(
        greatest(toxic, adjusted_count)
    )
    llr = _log_likelihood_term(support, clean, base_rate) + _log_likelihood_term(
        clean, support, 1 - base_rate
    )
    top_terms = (
        term_counts_df.filter(
            (toxic > 1) & (support > (support + clean) * (1 + 2 * base_rate) / 3)
        )
        .select("kind", "term", llr.alias("evidence"))
        .filter(col("evidence") >= llr_threshold / 2)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    kinds, terms, scores = (column.to_numpy() for column in top_terms.columns)
    return {
        f"{tier}_{kind}": Lexicon(
            kind,
            terms[(kinds == kind_idx) & in_tier].view(np.uint64),
            *_LEARNED_MATCH_THRESHOLD,
        )
        for kind_idx, kind in enumerate(_TERM_KINDS)
        for tier, in_tier in (
            ("sure", scores >= llr_threshold),
            ("likely", scores >= llr_threshold / 2),
        )
    }


def _log_likelihood_term(
    count: Column, other_count: Column, base_rate: float
) -> Column:
    return zeroifnull(count * log(try_divide(count, count + other_count) / base_rate))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document counts and toxic-context bitmap, per batch."""
    for batch in rebatch(batches):
        terms = HashedTerms.of(batch["text"])
        words = terms.words
        is_toxic = batch["label"].to_numpy() >= 0.5
        toxic_positions = np.flatnonzero(is_toxic[words.text_no])
        is_first_word = np.diff(words.text_no, prepend=-1)[toxic_positions] > 0
        prev_hashes = np.where(
            is_first_word, 0, terms.hashes["words"][words.codes[toxic_positions - 1]]
        )
        for kind_idx, kind in enumerate(_TERM_KINDS):
            unique_terms, inverse = np.unique(terms.hashes[kind], return_inverse=True)
            term_doc_keys = np.sort(inverse[words.codes] * len(batch) + words.text_no)
            term_idx, doc_idx = np.divmod(
                term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(batch)
            )
            contexts = np.zeros(len(unique_terms), np.uint64)
            np.bitwise_or.at(
                contexts,
                inverse[words.codes[toxic_positions]],
                np.uint64(1) << (prev_hashes & 63),
            )
            yield pa.record_batch(
                {
                    "kind": np.full(len(unique_terms), kind_idx, np.int32),
                    "term": unique_terms.view(np.int64),
                    "toxic": np.bincount(
                        term_idx[is_toxic[doc_idx]], minlength=len(unique_terms)
                    ),
                    "clean": np.bincount(
                        term_idx[~is_toxic[doc_idx]], minlength=len(unique_terms)
                    ),
                    "contexts": contexts.view(np.int64),
                }
            )
