"""Tests for SentencePiece encoding and token counts against the reference tokenizers."""

import math
import os
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sightmill.common.sizing import create_small_df
from sightmill.llm.pieces import decode_ids, encode_texts, load_codec, read_model
from sightmill.llm.prefix_table import PrefixTableEncoder
from sightmill.llm.queries import get_sentencepiece_model_path
from sightmill.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_conflicting_columns,
)

MODEL_FILE = get_sentencepiece_model_path()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)
CODEC = load_codec(read_model(MODEL_FILE))

piece_strategy = st.integers(0, len(REFERENCE_TOKENIZER) - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
whitespace_strategy = st.integers(1, 70).map(" ".__mul__)
texts = st.lists(
    st.one_of(piece_strategy, whitespace_strategy, st.text(max_size=4)), max_size=12
).map("".join)


def naive_bpe_merge(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=40),
)
def test_prefix_table_matches_naive_bpe_including_ties(scores, text):
    assert PrefixTableEncoder(scores).split(text) == naive_bpe_merge(text, scores)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(texts, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(batch):
    ids = CODEC.encode(pa.array(batch), add_end=True)
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode(text, add_eos=True) for text in batch
    ]
    assert CODEC.decode(ids) == [text.replace("▁", " ") for text in batch]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.just(0),
            st.integers(3, 300),
            st.integers(3, len(REFERENCE_TOKENIZER) - 1),
        )
    )
)
def test_decode_matches_reference_tokenizer(ids):
    ids_with_bos_eos = [
        REFERENCE_TOKENIZER.bos_id(),
        *ids,
        REFERENCE_TOKENIZER.eos_id(),
    ]
    assert CODEC.decode(pa.array([ids_with_bos_eos])) == [
        REFERENCE_TOKENIZER.decode(ids_with_bos_eos)
    ]


def test_round_trip_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "IDS", "decoded"
    )
    result = (
        decode_ids(encode_texts(docs_df, MODEL_FILE), MODEL_FILE)
        .orderBy("doc_id")
        .toArrow()
    )
    expected = [
        REFERENCE_TOKENIZER.encode(text or "", add_eos=True) for text in EDGE_CASE_TEXTS
    ]
    assert result["ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in expected
    ]
    assert result["a.b c"].to_pylist() == ["extra"] * len(EDGE_CASE_TEXTS)


def test_decode_handles_null_and_out_of_vocabulary_ids(spark):
    ids_df = create_small_df(
        spark, [(None,), ([None, 264],), ([-1],), ([99_999],)], "ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df, MODEL_FILE).collect()]
    assert decoded == [
        "",
        "a",
        REFERENCE_TOKENIZER.decode([0]),
        REFERENCE_TOKENIZER.decode([0]),
    ]


def test_histogram_truncated_totals_and_quantiles_match_reference(spark):
    corpus = [
        *EDGE_CASE_TEXTS,
        *(make_text(seed, 100 * (seed % 7) ** 2) for seed in range(40)),
    ]
    lengths = sorted(len(REFERENCE_TOKENIZER.encode(text or "")) for text in corpus)
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus), "n_tokens", "band"
    )
    histogram_df = length_histogram(docs_df, MODEL_FILE)
    assert sorted(histogram_df.collect()) == [
        (
            length,
            n_docs,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            len(lengths),
            sum(lengths),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length, n_docs in sorted(Counter(lengths).items())
    ]
    limits = sorted({0, 1, 512, 4096, lengths[20], lengths[-1], 10**9})
    assert sorted(truncated_totals(histogram_df, limits).collect()) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    percentiles = [0, 14, 50, 56, 99, 100]
    assert sorted(
        length_quantiles(histogram_df, [p / 100 for p in percentiles]).collect()
    ) == [
        (p / 100, lengths[max(0, math.ceil(p * len(lengths) / 100) - 1)])
        for p in percentiles
    ]


def test_count_tokens_with_json_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for row in count_tokens(make_documents(spark, EDGE_CASE_TEXTS[:8]), path).collect():
        assert row.n_tokens == len(
            tokenizer.encode(row.text or "", add_special_tokens=False)
        )


def test_handles_empty_input(spark):
    assert (
        encode_texts(make_documents(spark, []), MODEL_FILE, decode_again=True).collect()
        == []
    )
    assert length_histogram(make_documents(spark, []), MODEL_FILE).collect() == []
