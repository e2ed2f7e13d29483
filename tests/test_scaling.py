"""Check that operators optimized for large or skewed data match their naive equivalents."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.operators import assertions, frames, joins, percentiles
from plumbline.operators.counting import count_rows
from plumbline.operators.joins import Lookup, filter_new_rows
from plumbline.operators.percentiles import (
    aggregate_with_percentiles,
    approx_percentile_expr,
)
from plumbline.operators.ranking import get_first_per_group, get_first_rows, number_rows
from plumbline.session import cut_lineage, run_in_parallel, new_shared_path
from plumbline.sources.files import list_names, make_temporary_folder
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    create_df,
    plan_of,
    rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["in memory", "by ranges"])
def percentile_method(request, monkeypatch):
    if request.param == "by ranges":
        monkeypatch.setattr(percentiles, "VALUES_PER_TASK", 0)


@pytest.fixture
def skewed(spark):
    keys = ["hot", "hot", None, "cold", "hot", "unmatched"] * 200
    return create_df(spark, "id int, key string", enumerate(keys))


@pytest.fixture
def facts(spark):
    df = create_df(spark, "key string, fact int", [("hot", 1), ("cold", 2), (None, 3)])
    return Lookup.of(df, "key")


def percentile_by_group(spark, records):
    df = create_df(spark, "g string, v double, n bigint", records)
    result_df = aggregate_with_percentiles(
        df, "g", "n", 0.95, {"p": "v"}, {"size": "sum(n)"}
    )
    return rows(result_df, "g", "p")


def test_small_lookup_uses_broadcast_join(skewed, facts):
    joined_df = facts.attach(skewed, "id")
    assert "BroadcastHashJoin" in plan_of(joined_df)
    expected = {
        ("hot", 1): 600,
        ("cold", 2): 200,
        (None, 3): 200,
        ("unmatched", None): 200,
    }
    assert Counter(rows(joined_df, "key", "fact")) == expected


def test_large_lookup_salts_hot_keys_and_matches_broadcast_join(
    skewed, facts, monkeypatch
):
    expected = rows(facts.attach(skewed, "id"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(joins, "SALTED_KEYS", 2)
    joined_df = facts.attach(skewed, "id")
    assert "SortMergeJoin" in plan_of(joined_df)
    assert rows(joined_df) == expected
    partition_counts = Counter(rows(joined_df, "key", "spark_partition_id()"))
    assert (
        max(count for (key, _), count in partition_counts.items() if key == "hot") < 250
    )


def test_filter_new_rows_excludes_existing_keys(spark):
    assert rows(filter_new_rows(spark.range(5), spark.range(2, 100), "id")) == [
        (0,),
        (1,),
    ]


@given(st.lists(st.none() | st.integers(0, 3), min_size=20, max_size=80))
def test_row_numbers_match_global_sort(spark, values):
    df = create_df(spark, "id int, v int", enumerate(values))
    numbered_df = number_rows(df, [F.desc_nulls_last("v"), "id"], "n")
    sorted_ids = sorted(
        range(len(values)), key=lambda i: (values[i] is None, -(values[i] or 0), i)
    )
    assert rows(numbered_df, "n", "id") == list(enumerate(sorted_ids, start=1))
    assert "SinglePartition" not in plan_of(numbered_df)


def test_number_rows_handles_empty_input(spark):
    assert rows(number_rows(spark.range(0), ["id"], "n")) == []


@pytest.mark.parametrize("count", [1, 40, 990, 5000])
def test_get_first_rows_returns_lowest_keys(spark, count):
    keys = random.Random(count).sample(range(-(10**12), 10**12), 1000)
    df = create_df(spark, "id bigint", [(key,) for key in keys])
    assert rows(get_first_rows(df, "id", count)) == [
        (key,) for key in sorted(keys)[:count]
    ]


def test_get_first_per_group_includes_group_size(spark):
    df = create_df(
        spark, "note string, g int, at int", [("a", 1, 2), ("b", 1, 1), ("c", None, 5)]
    )
    assert rows(get_first_per_group(df, ["g"], ["at"])) == [
        ("b", 1, 1, 2),
        ("c", None, 5, 1),
    ]


@pytest.mark.parametrize("size", [500, 2000])
def test_duplicate_detection_bounds_records_per_task(spark, monkeypatch, size):
    monkeypatch.setattr(assertions, "RECORDS_PER_TASK", 100)
    df = spark.range(2 * size).selectExpr("id", f"id % {size} AS v")
    duplicates_df = assertions.find_duplicate_records(df, "id")
    assert rows(duplicates_df) == [(v, v, v + size, 2) for v in range(size)]
    assert max(Counter(rows(duplicates_df, "spark_partition_id()")).values()) <= 100


def test_duplicate_counts_on_skewed_data_match_group_by(spark, monkeypatch):
    monkeypatch.setattr(assertions, "RECORDS_PER_TASK", 100)
    value_pairs = [(0.0, NAN), (-0.0, -NAN), (None, 1.0)] * 300
    value_pairs += [(1.0, None), (None, None), (None, None)]
    value_pairs += [
        (a, float(n)) for n in range(100) for a in (0.0, -0.0, NAN, -NAN, 7.0)
    ]
    records = [(n % 700 or None, *pair) for n, pair in enumerate(value_pairs)]
    df = create_df(spark, "id int, `a.b` double, digest double", records)
    baseline_df = df.groupBy("`a.b`", "digest").agg(
        F.min("id"), F.max("id"), F.count("*").alias("n")
    )
    actual = rows(assertions.find_duplicate_records(df, "id"))
    assert len(actual) == 203
    assert_same_rows(actual, rows(baseline_df.filter("n > 1")))
    assert rows(assertions.find_duplicate_records(df.limit(0), "id")) == []


@pytest.mark.usefixtures("percentile_method")
def test_percentiles_match_numpy(spark):
    rng = random.Random(3)
    sizes = {
        "hot": 600,
        "single": 1,
        "pair": 2,
        None: 21,
        **{f"g{n}": n for n in range(3, 30)},
    }
    records = [
        (group, round(rng.gauss(0, 9), 1), rng.choice([1, 1, 1, 40]))
        for group, size in sizes.items()
        for _ in range(size)
    ]
    values = {
        name: [v for g, v, n in records if g == name for _ in range(n)]
        for name in sizes
    }
    expected = [(group, float(np.percentile(values[group], 95))) for group in sizes]
    assert_same_rows(percentile_by_group(spark, records), expected)


@pytest.mark.usefixtures("percentile_method")
def test_percentiles_skip_nulls_and_sort_nan_last(spark):
    records = [
        ("rare", 1.0, 99),
        ("rare", NAN, 1),
        ("rare", None, 500),
        ("empty", None, 1),
    ]
    records += [
        ("common", 1.0, 9),
        ("common", NAN, 1),
        ("common", NAN, 1),
        ("huge", INF, 3),
    ]
    expected = [("rare", 1.0), ("common", NAN), ("empty", None), ("huge", INF)]
    assert_same_rows(percentile_by_group(spark, records), expected)


def test_approx_percentiles_sort_nan_last(spark):
    tails = {"few": [NAN] * 2, "many": [NAN] * 30, "infinite": [INF] * 30 + [NAN]}
    records = [
        (g, v) for g, tail in tails.items() for v in [*tail, *map(float, range(1, 99))]
    ]
    df = create_df(spark, "g string, v double", records)
    estimates_df = df.groupBy("g").agg(F.expr(approx_percentile_expr("v", 0.95)))
    assert_same_rows(
        rows(estimates_df), [("few", 95.0), ("many", NAN), ("infinite", INF)]
    )


def test_many_conditional_counts_match_with_and_without_distinct_counts(spark):
    df = spark.range(200).selectExpr("nullif(id, 7) AS v", "nullif(id % 3, 0) AS g")
    conditions = [f"v > {threshold}" for threshold in range(70)]
    baseline = collect_by_key(count_rows(df, conditions, by=["g"]), "g", "counts")
    with_distinct = rows(count_rows(df, conditions, ["v", "string(v % 5)"], ["g"]))
    sizes = [(None, 67, 67), (1, 67, 66), (2, 66, 66)]
    assert with_distinct == [
        (g, size, [*baseline[g], distinct, 5]) for g, size, distinct in sizes
    ]


def test_cut_lineage_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in cut_lineage(spark.range(3)).rdd.toDebugString().decode()
    )


def test_shared_paths_are_unique_and_under_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_shared_path(fake_spark, "work").startswith("hdfs://cluster/shared/work-")
    assert new_shared_path(fake_spark, "work") != new_shared_path(fake_spark, "work")


def test_shared_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(conf={}, sparkContext=fake_context), "work")


def test_parallel_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_make_temporary_folder_requires_new_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))
    make_temporary_folder(spark, f"{tmp_path}/a, b")
    assert list_names(spark, str(tmp_path)) == ["a, b"]
    assert (
        list_names(spark, f"{tmp_path}/a, b")
        == list_names(spark, f"{tmp_path}/none")
        == []
    )


def test_ensure_parallelism_repartitions_only_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    path = str(tmp_path / "100% odd näme")
    spark.range(1000, numPartitions=2).write.parquet(path)
    df = spark.read.parquet(path)
    assert "Exchange" in plan_of(frames.ensure_parallelism(df))
    monkeypatch.setattr(frames, "ROW_GROUP_BYTES", 100)
    assert "Exchange" not in plan_of(frames.ensure_parallelism(df))


def test_ensure_parallelism_uses_session_filesystem_config(spark, tmp_path, configure):
    spark.range(10, numPartitions=1).write.parquet(str(tmp_path / "table"))
    configure("fs.viewfs.mounttable.elsewhere.link./data", tmp_path.as_uri())
    assert (
        frames.ensure_parallelism(
            spark.read.parquet("viewfs://elsewhere/data/table")
        ).count()
        == 10
    )
