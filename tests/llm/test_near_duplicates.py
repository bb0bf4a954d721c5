"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections.abc import Iterable, Mapping
from itertools import combinations, pairwise

import pytest

from sightmill.common.sizing import create_small_df
from sightmill.llm.components import connected_components
from sightmill.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lowered_words,
    make_text,
    with_conflicting_columns,
)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(lowered_words, texts.values())):
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + 5]) for start in starts}
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    )
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "paths",
    [ChosenPathConfig(), ChosenPathConfig(max_depth=3, leaf_size=24, chunk_size=8)],
)
def test_groups_match_brute_force(spark, paths):
    rng = random.Random(0)
    cluster = [
        apply_random_edits(make_text(5, 100), rng.randrange(6), rng) for _ in range(150)
    ]
    variants = [apply_random_edits(text, 2, rng) for text in cluster[:40]]
    shared_prefix = [
        f"{make_text(6, 60)} {make_text(seed, 30)}" for seed in range(100, 160)
    ]
    chain = [make_numbered_words(10 * step, 100 + 10 * step) for step in range(30)]
    # Sharing 30 of 40 shingles exactly meets the similarity threshold; 29 falls below it.
    boundary = [
        make_numbered_words(1000, 1044),
        make_numbered_words(1000, 1034),
        make_numbered_words(2000, 2044),
        make_numbered_words(2000, 2033),
    ]
    short = ["A b", "a\tB", "a b c", "É", "é", "a b c d e", "a b c d"]
    texts = [
        *EDGE_CASE_TEXTS,
        *cluster,
        *variants,
        *shared_prefix,
        *chain,
        *boundary,
        *short,
    ]
    texts += [
        apply_random_edits(text, 1, rng)
        for text in (*shared_prefix[:10], EDGE_CASE_TEXTS[-1])
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(make_documents(spark, texts), paths)
    assert sorted(result_df.collect()) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, make_text(1)),
        (3, make_text(1)),
        (3, make_text(1)),
        (4, make_text(1)),
        (4, make_text(2)),
    ]
    rows += [(5, make_text(2) + " more"), (6, None), (7, None)]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string")
    docs_df = with_conflicting_columns(docs_df, "kept", "parent", "node", "minhashes")
    result_rows = find_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [row.component_id for row in result_rows] == [None, 3, 3, 3, 3, 3, 6, 7]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 7]
    assert find_near_duplicates(docs_df.limit(0)).collect() == []


def test_connected_components_on_long_path_and_star_centered_on_max_id(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(500, 600))]
    edges_df = create_small_df(
        spark, (sorted(edge)[::-1] for edge in edges), "doc_id long, parent long"
    )
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(pair for pair in component_ids.items() if pair[0] != pair[1])
    assert sorted(connected_components(edges_df).collect()) == expected


def test_higher_recall_requires_more_trees():
    low, medium, high = (
        ChosenPathConfig(recall=recall).n_trees for recall in (0.9, 0.999, 0.99999)
    )
    assert low < medium < high
    assert ChosenPathConfig(threshold=1).n_trees == 1
