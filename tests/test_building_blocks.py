"""Tests for shared storage, joins, ordering, upserts and pretrained models on synthetic data."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from sightmill.common.joins import LookupTable
from sightmill.common.ordering import (
    RANGE_PARTITION_COLUMN,
    add_range_partition_id,
    add_exclusive_prefix_sum,
)
from sightmill.common.sizing import (
    collect_bounded,
    create_small_df,
    repartition_small_scan,
)
from sightmill.models.supplied import Forest, LinearModel
from sightmill.operators.scoring import vote
from sightmill.sources.upsert_table import UpsertTable
from sightmill.storage import new_staging_path, replace_table, get_shared_folder


def make_session_without_shared_dir(master: str, checkpoint_dirs: list):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_staging_path_is_under_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_staging_path(session, "work").startswith(f"{tmp_path}/")


def test_checkpoint_dir_is_required_except_in_local_mode():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_dir("yarn", checkpoint_dirs))
    assert [
        get_shared_folder(make_session_without_shared_dir("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "holiday.jpg").write_bytes(b"made up")
    with pytest.raises(FileExistsError, match="holiday.jpg"):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "holiday.jpg").exists()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_repartitions_scan_only_when_underpartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=2 * parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, how):
    join_key = when(col("id") < 3000, 1).when(col("id") < 3900, col("id") % 90)
    skewed_df = spark.range(4000).withColumn("key", join_key)
    lookup_df = spark.range(60).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = LookupTable(lookup_df, "key").attach(skewed_df, how)
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert joined_df.count() == skewed_df.join(lookup_df, "key", how).count()
    key_partitions_df = joined_df.select("key", spark_partition_id().alias("task"))
    assert how == "anti" or key_partitions_df.filter("key = 1").distinct().count() > 3


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sum_for_group_spanning_multiple_range_partitions(spark):
    values = np.random.default_rng(0).integers(0, 9, 900).tolist()
    rows = [("big", position, value) for position, value in enumerate(values)] + [
        ("tiny", 5, 3)
    ]
    df = spark.createDataFrame(rows[::-1], "name string, place int, value int")
    sizes_df = (
        add_range_partition_id(df, ["name"], ["place"])
        .groupBy(RANGE_PARTITION_COLUMN)
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < 250
    totals_df = add_exclusive_prefix_sum(
        df, ["name"], ["place"], col("value"), "before"
    )
    prefix_sums = [row.before for row in totals_df.orderBy("name", "place").collect()]
    assert prefix_sums == [*accumulate(values[:-1], initial=0), 0]


def test_upsert_handles_replays_compaction_and_failed_writes(spark, tmp_path):
    schema = "name string, n int"
    table = UpsertTable(spark, str(tmp_path), schema, ["name"], compact_every=3)
    assert table.read().collect() == []
    expected = {}
    for version in [0, 1, 1, 2, 2, 3, 4]:
        changes = {} if version == 3 else {"always": version, f"only{version}": version}
        table.upsert(create_small_df(spark, changes.items(), schema), version)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not any("version=1" in path for path in table.read().inputFiles())

    failing_df = spark.range(1).select(
        lit("always").alias("name"), expr("int(1 / id)").alias("n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert dict(table.read().collect()) == expected
    table.upsert(create_small_df(spark, [("always", 9)], schema))
    assert dict(table.read().collect()) == expected | {"always": 9}


Node = Row(
    "tree_no",
    "node_no",
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "class_shares",
)


def make_leaf_node(tree_no: int, node_no: int, *probabilities: float) -> Row:
    return Node(tree_no, node_no, -1, 0.0, -1, -1, list(probabilities))


def test_forest_thresholds_ties_and_null_features(spark):
    nodes = [
        Node(0, 0, 1, 0.5, 7, 3, [0.5, 0.5]),
        make_leaf_node(0, 7, 0.5, 0.5),
        make_leaf_node(0, 3, 0.0, 1.0),
    ]
    forest = Forest([*nodes, make_leaf_node(4, 0, 0.5, 0.5)], ["b", "a"])
    df = create_small_df(
        spark, [([9, 0.5],), ([0, 0.51],), (None,)], "features array<float>"
    )
    predictions = forest.classify(df).drop("features").collect()
    assert predictions == [(0, "b", 0.5), (1, "a", 0.75), (None, None, None)]


@pytest.mark.parametrize(
    "nodes, message",
    [
        ([Node(0, 0, 0, 0.0, 1, 2, [1.0]), make_leaf_node(0, 1, 1.0)], "lacks"),
        ([Node(0, 0, 0, 0.0, 0, 1, [1.0]), make_leaf_node(0, 1, 1.0)], "cycle"),
        ([make_leaf_node(0, 0, 0.5, 0.5)], "one share per label"),
    ],
)
def test_rejects_malformed_forest(nodes, message):
    with pytest.raises(ValueError, match=message):
        Forest(nodes, ["a"])


def test_vote_counts_by_label_and_breaks_ties_by_model_order(spark):
    def make_constant_model(*labels: str) -> LinearModel:
        return LinearModel(np.zeros((2, 1)), np.array([1.0, 0.0]), labels)

    df = create_small_df(spark, [([1.0],)], "features array<float>")
    models = {
        "first": make_constant_model("z", "a"),
        "second": make_constant_model("a", "z"),
        "third": make_constant_model("m", "a"),
    }
    assert vote(df, models).collect() == [("z", 1)]
    assert vote(df, models | {"third": make_constant_model("a", "m")}).collect() == [
        ("a", 2)
    ]
