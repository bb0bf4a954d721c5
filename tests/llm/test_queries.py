"""Tests for the built-in queries and corpus pipeline on sample tables and edge cases."""

import hashlib
import html
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sightmill.common.sizing import create_small_df
from sightmill.llm import queries
from sightmill.llm.tables import SCHEMAS
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, with_conflicting_columns, words
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.llm.test_quality_rules import compute_expected_counts


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def groups(texts) -> list[tuple]:
    return brute_force_near_duplicates(texts)


def test_round_trip_and_histogram(spark, sample_dir, texts):
    encoded = {
        doc_id: REFERENCE_TOKENIZER.encode(text, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert sorted(queries.sentencepiece_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
    histogram_df = queries.token_length_histogram(spark, sample_dir).select(
        "n_tokens", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(
        len(ids) - 1 for ids in encoded.values()
    )


def test_page_main_text(spark, sample_dir):
    expected = []
    for page_id, page in read_column_by_id(sample_dir, "pages", "html").items():
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, paragraphs))
        expected.append({"page_id": page_id, "text": text, "n_chars": len(text)})
    assert_rows(queries.page_main_text(spark, sample_dir).drop("url"), expected)


def test_quality_verdicts(spark, sample_dir, texts):
    quality = read_column_by_id(sample_dir, "labels", "quality")
    for row in collect_rows(queries.quality_verdicts(spark, sample_dir)):
        assert compute_expected_counts(texts[row["doc_id"]]).items() <= row.items()
        if row["doc_id"] in quality:
            assert row["kept"] == (
                quality[row["doc_id"]] == 1 and not row["base_failed"]
            )


def test_top_inner_products(spark, sample_dir):
    result_df = queries.top_inner_products(spark, sample_dir)
    assert_matches_sql(result_df, queries.TOP_INNER_PRODUCTS_SQL, sample_dir)


@pytest.mark.parametrize(
    "query, name, fold, n_folds",
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, name, fold, n_folds
):
    labels = read_column_by_id(sample_dir, "labels", name)
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % n_folds == fold
    }
    rows = sorted(query(spark, sample_dir).collect())
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in test_rows} == held_out_ids
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in test_rows if labels[r.doc_id] == label]
            )
            > 0.8
        )

    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    flipped_labels = (
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    )
    labels_df = create_small_df(spark, flipped_labels, f"doc_id bigint, {name} int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    rows = queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2
    }
    assert sum(row.score for row in rows) > 0.9 * sum(row.base_score for row in rows)


def test_near_duplicate_groups(spark, sample_dir, groups):
    assert sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == groups


def test_source_mix(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(words(texts[row.doc_id])) and row.taken <= 2 * row.size
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    assert list(sampled_sizes.values()) == pytest.approx(
        [target for _, target in sampled_sizes], rel=0.02
    )


def test_pipeline_applies_all_stages(spark, sample_dir, texts, groups):
    rows = collect_rows(corpus_pipeline.run(spark, sample_dir))
    copies = Counter(row["doc_id"] for row in rows)
    assert set(copies.values()) == {1, 2} and len(copies) > len(texts) / 2
    quality, toxic = (
        read_column_by_id(sample_dir, "labels", name) for name in ("quality", "toxic")
    )
    assert all(quality.get(doc_id, 1) for doc_id in copies)
    assert sum(toxic.get(doc_id, 0) for doc_id in copies) < 0.15 * sum(toxic.values())
    components = [component for doc_id, _, component, _ in groups if doc_id in copies]
    assert len(components) == len(set(components))
    for row in rows:
        assert set(REFERENCE_TOKENIZER.decode(row["ids"]).split("\n")) <= set(
            texts[row["doc_id"]].split("\n")
        )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {6: 1, 7: 1, 9: 1, 20: 2, None: 1}),
        ("toxicity", dict.fromkeys([*range(10), None], 1) | {20: 2}),
        ("near_dedup", dict.fromkeys([*range(7), 8, 9, 20], 1)),
        ("mixing", dict.fromkeys([3, 4, 5, 6, 7, 8, None], 2) | {9: 1, 20: 4}),
        ("sentencepiece", dict.fromkeys([*range(10), None], 1) | {20: 2}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, expected):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, make_text(20), "en", "a", 1)] * 2 + [
        (None, make_text(21), "en", "a", 1)
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMAS["documents"]), "kept", "score", "size"
    )
    create_small_df(spark, [], SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, str(tmp_path))
    assert Counter(result_df.toArrow()["doc_id"].to_pylist()) == expected
    assert (
        name == "sentencepiece" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert stage(spark, docs_df.limit(0), str(tmp_path)).collect() == []
