"""Tests for line- and document-level quality rules on synthetic clean and low-quality text."""

import random
import re
from collections import Counter

from sightmill.llm.quality_rules import apply_quality_rules, keep_clean_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_conflicting_columns,
    words,
)

BAD_LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "  Back to top": "navigation",
    "Copyright 2020. All rights reserved.": "boilerplate",
    "words without any end of a sentence": "punctuation",
    "buy*** now### cheap$$$ pills.": "punctuation",
    "LOOK!! HERE!! NOW!!": "punctuation",
    "very very very good good good.": "stutter",
}


def compute_expected_counts(text: str | None) -> dict:
    doc_words = words(text)
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(doc_words) < 50
        or 2 * len(repeated_positions) > len(doc_words),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("ab#é😀   \n\n\t\r", k=rng.randrange(400)))
        for _ in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *noise, "a a a a", "a b c", "x\n\n \n \nx\nx \nx"]
    expected = [
        {"doc_id": doc_id} | compute_expected_counts(text)
        for doc_id, text in enumerate(texts)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, texts), "n_words", "KEPT")
    )
    assert_rows(result_df.select(*expected[0]), expected)
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_removes_bad_lines_and_keeps_document(spark):
    texts = [f"{make_text(1)}\n{line}\n\n{make_text(2)}" for line in BAD_LINES]
    rows = apply_quality_rules(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.broken_rules for row in rows] == [[rule] for rule in BAD_LINES.values()]
    assert {(row.kept, row.clean_text) for row in rows} == {
        (True, f"{make_text(1)}\n\n{make_text(2)}")
    }


def test_drops_document_when_too_much_text_is_removed(spark):
    bad_line = " | ".join(words(make_text(3, 200)))
    policy_mention = (
        make_text(5, 25).replace("\n", " ")
        + " Our privacy policy is long, "
        + make_text(6, 25)
    )
    texts = [
        make_text(4),
        f"{make_text(4)}\n{bad_line}",
        None,
        policy_mention,
        f"{make_text(4)}\nHome",
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "kept")
    clean_df = keep_clean_documents(docs_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:3] for row in clean_df.collect()) == [
        (0, make_text(4), "extra"),
        (3, policy_mention, "extra"),
        (4, make_text(4), "extra"),
    ]
    assert keep_clean_documents(docs_df.limit(0)).collect() == []


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    keep_clean_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
