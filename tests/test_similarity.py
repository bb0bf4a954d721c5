"""Tests for similarity reports and nearest-neighbour search against brute-force cosines."""

import math
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, size, spark_partition_id

from sightmill.common.sizing import create_small_df
from sightmill.functions.matching import NearestNeighborIndex
from sightmill.functions.packed import pack, unpack
from sightmill.functions.vectors import cosine
from sightmill.operators import search
from sightmill.operators.neighbours import match_to_samples, find_nearest_neighbours
from sightmill.operators.similarity import QUANTILES, draw_random_pairs
from sightmill.queries import inputs, similarity
from tests import brute_force
from tests.compare import assert_rows, collect_rows

SAMPLE_COLUMNS = "sample_id bigint, label string, features array<float>"


def compute_cosines_by_class_pair(data_dir: str) -> dict[tuple[str, str], np.ndarray]:
    samples = sorted(brute_force.valid_samples(data_dir), key=lambda row: row["label"])
    classes = {
        label: list(rows) for label, rows in groupby(samples, lambda row: row["label"])
    }
    result = {}
    for a, b in combinations_with_replacement(classes, 2):
        matrix = brute_force.pairwise_cosines(classes[a], classes[b])
        result[a, b] = (
            matrix[np.triu_indices(len(matrix), 1)] if a == b else matrix.ravel()
        )
    return result


def validate_neighbours_and_get_recall(
    neighbours_df, samples: list[dict], k: int = 5
) -> float:
    """Validate the neighbours and return recall at ``k`` against a brute-force search."""
    k = min(k, len(samples) - 1)
    id_to_index = {row["sample_id"]: index for index, row in enumerate(samples)}
    matrix = brute_force.pairwise_cosines(samples, samples)
    np.fill_diagonal(matrix, -np.inf)
    thresholds = np.sort(matrix, axis=1)[:, -k] - 1e-6
    rows = sorted(neighbours_df.collect(), key=lambda row: (row.sample_id, row.rank))
    assert len(rows) == k * len(samples)
    for sample_id, group in groupby(rows, lambda row: row.sample_id):
        sample_index, ranked = id_to_index[sample_id], list(group)
        assert [row.rank for row in ranked] == list(range(1, k + 1))
        sort_keys = [(-row.cosine, row.neighbour_id) for row in ranked]
        assert sort_keys == sorted(set(sort_keys))
        for row in ranked:
            neighbour_index = id_to_index[row.neighbour_id]
            assert row.cosine == pytest.approx(
                matrix[sample_index, neighbour_index], abs=1e-12
            )
            assert row.label == samples[sample_index]["label"]
            assert row.neighbour_label == samples[neighbour_index]["label"]
    return np.mean(
        [row.cosine >= thresholds[id_to_index[row.sample_id]] for row in rows] or [1]
    )


def make_samples_df(spark, matrix: np.ndarray):
    rows = [
        (sample_id, None, vector) for sample_id, vector in enumerate(matrix.tolist())
    ]
    return create_small_df(spark, rows, SAMPLE_COLUMNS)


def test_cosine_edge_cases(spark):
    cases = [
        ([1, 2, 2], [2, 1, 2], 8 / 9),
        ([0, 0, 0], [1, 2, 2], 0.0),
        ([1e-7], [1], 0.1),
        ([3e38, 3e38], [-3e38, -3e38], -1.0),
        ([1, 2], [1, 2, 3], None),
        ([], [], None),
        (None, [1], None),
        ([None], [1], None),
        ([math.nan], [1], None),
        ([math.inf], [1], None),
    ]
    pairs = create_small_df(
        spark, cases, "a array<float>, b array<double>, expected double"
    )
    for row in pairs.select("expected", cosine("a", "b"), cosine("b", "a")).collect():
        assert row[1] == row[2] == pytest.approx(row.expected)


@pytest.mark.parametrize("spread", [1, 1e-2, 1e-4])
def test_top_k_matches_are_exact_for_near_duplicate_vectors(spread):
    matrix = np.float32(1 + spread * np.random.default_rng(0).normal(size=(400, 64)))
    matrix[300:] = matrix[0]
    ids = np.arange(400)[::-1]
    rows = [{"features": vector} for vector in matrix]
    _, match_indices, cosines = NearestNeighborIndex(matrix, ids).best(matrix, 3)
    expected = -np.sort(-brute_force.pairwise_cosines(rows, rows))[:, :3]
    np.testing.assert_allclose(cosines.reshape(-1, 3), expected, rtol=0, atol=1e-14)
    assert ids[match_indices[:3]].tolist() == [0, 1, 2]


def test_mean_similarity_matches_mean_over_all_pairs(spark, data_dir):
    expected = [
        {"label_a": a, "label_b": b, "n_pairs": len(values)}
        | {"mean_cosine": values.mean() if len(values) else None}
        for (a, b), values in compute_cosines_by_class_pair(data_dir).items()
    ]
    assert_rows(similarity.mean_similarity_by_class_pair(spark, data_dir), expected)


def test_similarity_quantiles_are_within_rank_error(spark, data_dir):
    ground_truth = compute_cosines_by_class_pair(data_dir)
    rows = similarity.similarity_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        pair for pair in ground_truth if len(ground_truth[pair])
    )
    for row in rows:
        values = ground_truth[row.label_a, row.label_b]
        assert row.n_pairs == len(values) and row.p05 <= row.p50 <= row.p95
        for name, quantile in QUANTILES.items():
            assert np.mean(values < row[name] - 1e-6) <= quantile + 0.02
            assert np.mean(values <= row[name] + 1e-6) >= quantile - 0.02


def test_nearest_neighbours(spark, data_dir):
    neighbours_df = similarity.nearest_neighbours_approx(spark, data_dir)
    assert (
        validate_neighbours_and_get_recall(
            neighbours_df, brute_force.usable_samples(data_dir)
        )
        >= 0.9
    )


@pytest.mark.usefixtures("as_if_large")
def test_nearest_neighbours_with_nested_pivots_and_tiled_cells(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(search, "MAX_CELL_SIZE", 12)
    monkeypatch.setattr(search, "FAN_OUT", 10)
    monkeypatch.setattr(search, "MEMBERS_PER_TILE", 20)
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 100)
    neighbours_df = find_nearest_neighbours(
        inputs.read_usable_samples(spark, sample_dir)
    )
    assert (
        validate_neighbours_and_get_recall(
            neighbours_df, brute_force.usable_samples(sample_dir)
        )
        >= 0.9
    )


def test_adaptive_probing_maintains_recall_for_unclustered_vectors(spark):
    samples = make_samples_df(spark, np.random.default_rng(0).normal(size=(3000, 64)))
    assert (
        validate_neighbours_and_get_recall(
            find_nearest_neighbours(samples), collect_rows(samples)
        )
        >= 0.9
    )


def test_near_duplicates_do_not_increase_shard_probes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 2)) @ rng.normal(size=(2, 64))
    matrix[:2000] = matrix[0] + rng.normal(0, 1e-5, (2000, 64))
    probe_counts = []
    match_in_cells = search._match_in_cells

    def count_probes(probes, members, k):
        probe_counts.append(probes.count())
        return match_in_cells(probes, members, k)

    monkeypatch.setattr(search, "_match_in_cells", count_probes)
    neighbours_df = find_nearest_neighbours(make_samples_df(spark, matrix))
    assert (
        neighbours_df.filter("sample_id < 2000 AND cosine > 0.999999").count()
        == 5 * 2000
    )
    assert len(probe_counts) == 1 and probe_counts[0] <= 2 * len(matrix)


def test_vectors_are_replicated_once_per_shard_without_changing_results(
    spark, monkeypatch
):
    samples = make_samples_df(
        spark, np.random.default_rng(0).integers(0, 9, (1500, 64)) / 4
    )
    probe_stats = []
    match_in_cells = search._match_in_cells

    def record_probe_stats(probes, members, k):
        aggregates = count("*"), F.sum(size("_cells")), F.max(octet_length("features"))
        probe_stats.append(probes.agg(*aggregates).first())
        return match_in_cells(probes, members, k)

    monkeypatch.setattr(search, "_match_in_cells", record_probe_stats)
    monkeypatch.setattr(search, "MAX_CELL_SIZE", 16)
    baseline = sorted(find_nearest_neighbours(samples).collect())
    monkeypatch.setattr(search, "SHARDS_PER_CORE", 8)
    assert sorted(find_nearest_neighbours(samples).collect()) == baseline
    (n_copies, n_probes, n_bytes), (n_copies_small_shards, n_probes_small_shards, _) = (
        probe_stats
    )
    assert (
        n_probes == n_probes_small_shards > 3 * n_copies
        and n_copies < n_copies_small_shards
    )
    assert n_bytes < 4 * 64


def test_near_duplicates_do_not_increase_cell_probes_within_shards(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 2)) @ rng.normal(size=(2, 64))
    matrix[:2000] = matrix[0] + rng.normal(0, 1e-5, (2000, 64))
    vectors = make_samples_df(spark, matrix).drop("label")
    index = search.CellIndex(vectors.toDF("match_id", "features"))
    _, n_cells = index._calibrate(vectors.toDF("query_id", "features"), 6)
    assert n_cells <= 2


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_pack_round_trip_is_lossless(precision):
    matrix = np.random.default_rng(0).normal(size=(20, 33)).astype(precision)
    matrix[0, :3] = (
        -0.0,
        np.finfo(precision).smallest_subnormal,
        np.finfo(precision).max,
    )
    unpacked = unpack(pack(matrix))
    assert unpacked.shape == matrix.shape and unpacked.tobytes() == matrix.tobytes()


@pytest.mark.parametrize("matrix", [np.ones((1, 3)), np.eye(3), np.zeros((9, 3))])
def test_nearest_neighbours_with_few_or_identical_vectors(spark, matrix):
    samples = make_samples_df(spark, matrix)
    assert (
        validate_neighbours_and_get_recall(
            find_nearest_neighbours(samples), collect_rows(samples)
        )
        == 1
    )


def test_match_new_images(spark, data_dir):
    uploads = brute_force.images(data_dir, "new_images")
    samples = brute_force.valid_samples(data_dir)
    id_to_index = {row["sample_id"]: index for index, row in enumerate(samples)}
    rows = similarity.match_new_images_approx(spark, data_dir).collect()
    assert len(rows) == len(uploads)
    matches = {row.upload_id: row for row in rows}
    within_tolerance = []
    for upload, cosines in zip(uploads, brute_force.pairwise_cosines(uploads, samples)):
        match = matches[upload["upload_id"]]
        assert match.cosine == pytest.approx(
            cosines[id_to_index[match.match_id]], abs=1e-6
        )
        assert match.match_label == samples[id_to_index[match.match_id]]["label"]
        within_tolerance.append(match.cosine >= cosines.max() - 0.001)
    assert np.mean(within_tolerance) >= 0.9


def test_match_without_samples_returns_nulls(spark):
    vectors = make_samples_df(spark, np.ones((1, 3)))
    assert match_to_samples(vectors, "sample_id", vectors.limit(0)).collect() == [
        (0, *[None] * 3)
    ]


def test_exact_search_rejects_queries_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_SCAN_QUERY_BYTES", 1000)
    vectors = make_samples_df(spark, np.ones((50, 8))).drop("label")
    with pytest.raises(ValueError, match="bytes of queries"):
        search.exact_search(vectors.toDF("query_id", "features"), vectors, 1)


def test_pair_sampling_for_many_classes_is_spread_across_partitions(spark):
    classes = spark.range(1000).selectExpr("string(id) AS label", "3L AS n")
    partition_counts = (
        draw_random_pairs(classes, n_draws=8)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(n for _, n in partition_counts) == 8 * math.comb(1000, 2) + 6 * 1000
    assert len(partition_counts) >= 16 and max(n for _, n in partition_counts) < 300_000
