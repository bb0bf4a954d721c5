"""Tests for source mixing: target sizes, sampling rates and rounding to copy counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightmill.common.sizing import create_small_df
from sightmill.llm import mixing
from sightmill.llm.mixing import mix_sources, plan_mix, allocate_budget
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def test_allocate_budget_redistributes_excess_over_limits():
    weights = {"a": 5, "b": 2, "c": 1}
    limits = {"a": 20, "b": 60, "c": 500, "unweighted": 9}
    assert allocate_budget(120, weights, limits) == {
        "a": 20,
        "b": 60,
        "c": 40,
        "unweighted": 0,
    }
    assert allocate_budget(16, weights, limits) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "unweighted": 0,
    }
    assert allocate_budget(999, weights, limits) == limits | {"unweighted": 0}


def test_rates_are_exponential_in_size_and_copies_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BITS_PER_PASS", 2)
    rng = np.random.default_rng(0)
    sources = rng.choice(["hot", "up", "down", "full"], 3000, p=[0.6, 0.2, 0.15, 0.05])
    sizes = rng.lognormal(3, 1, 3000).astype(int)
    docs_df = create_small_df(
        spark, zip(range(3000), sources, ("w " * n for n in sizes)), DOCUMENT_SCHEMA
    )
    weights = {"hot": 8, "up": 3.5, "down": 0.4, "full": 5}
    rows = plan_mix(docs_df, weights, 1.3).orderBy("doc_id").collect()
    assert (
        rows
        == plan_mix(docs_df.repartition(7), weights, 1.3).orderBy("doc_id").collect()
    )

    by_source = defaultdict(list)
    for row in rows:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        by_source[row.source].append(row)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        1.3 * sizes.sum()
    )
    assert by_source["full"][0].target == 2 * sizes[sources == "full"].sum()
    for group in by_source.values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            group[0].target, abs=5
        )
        slopes = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 2]
        assert slopes == pytest.approx(slopes[:1] * len(slopes))
    fractions = np.array(
        [(row.rate % 1, row.copies > row.rate) for row in rows if row.rate % 1]
    )
    for mask in (fractions[:, 0] < 0.5, fractions[:, 0] >= 0.5):
        assert fractions[mask, 1].mean() == pytest.approx(
            fractions[mask, 0].mean(), abs=0.05
        )


def test_plan_without_passthrough_columns_does_not_rescan_input(spark, tmp_path):
    rows = [(n, ["a", "b", None][n % 3], "w " * (n % 17) or None) for n in range(90)]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        path := str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(path)
    weights = {"a": 3, "b": 2, None: 1}
    narrow_df = plan_mix(docs_df, weights, keep_columns=False)
    wide_df = plan_mix(docs_df, weights)
    assert wide_df.inputFiles() and not narrow_df.inputFiles()
    assert (
        narrow_df.orderBy("doc_id").collect()
        == wide_df.drop("text").orderBy("doc_id").collect()
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, None, "a b"), (2, "é", None), (3, "Z", ""), (None, "a", "a b c")]
    rows += [(4, "a", "a b c")] * 2 + [(5, "long", "w " * 200_000)]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA),
        "size",
        "plan",
        "copies",
        "target",
    )
    calls = []

    def get_weights(sources):
        calls.append(sources)
        return {None: 1, "a": 1}

    mixed_df = mix_sources(docs_df, get_weights)
    assert (
        calls == [["Z", "a", "long", "é", None]] and mixed_df.columns == docs_df.columns
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 2, None: 2, 4: 4}
    plan_rows = plan_mix(docs_df, {"long": 1}, 0.7).filter("copies > 0").collect()
    assert [(row.doc_id, row.size, row.copies) for row in plan_rows] == [
        (5, 200_000, 1)
    ]
    assert plan_mix(docs_df.limit(0), get_weights).collect() == []
