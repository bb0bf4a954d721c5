"""Linear-time byte-pair encoding (BPE) using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if each token encodes to itself and
each adjacent pair is compatible, i.e. encodes to those same two tokens. So among the tokens that
end a given prefix, exactly one is compatible with the last token of the preceding text.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_NO_MERGE = -math.inf
_PAIR_CACHE_SIZE = 2**18

# One step in a token's merge history: (first symbol, last symbol, score of the next merge).
MergeStep = tuple[str, str, float]


class PrefixTableEncoder:
    """BPE tokenizer equivalent to repeatedly merging the top-scoring pair, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            if len(token) > 1:
                self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._history = lru_cache(len(scores))(self._trace_merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Each out-of-vocabulary character becomes its own token."""
        # last_tokens[n] is the last token of text[:n]; a single character unless a match replaces it.
        last_tokens = ["", *text]
        resolved_index = -1
        is_compatible = self._compatible
        for index, token in self._automaton.iter(text):
            if index != resolved_index and is_compatible(
                last_tokens[index + 1 - len(token)], token
            ):
                last_tokens[index + 1], resolved_index = token, index
        tokens, end = [], len(text)
        while end:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def _trace_merges(self, token: str) -> list[MergeStep]:
        """Return the merge steps from encoding ``token`` in isolation."""
        symbols, steps = list(token), []
        while True:
            scores = [self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
            best_score = max(scores, default=_NO_MERGE)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _test_pair(self, left: str, right: str) -> bool:
        """Return whether token ``right`` can follow ``left``, which is empty at the start of a text.

        Replays both merge histories in score order; no merge across the token boundary may win.
        """
        right_steps = self._history(right)
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(tail + head, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1
