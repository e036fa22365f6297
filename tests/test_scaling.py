"""Test that query plans and data movement scale to large, skewed tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from kinetrace.learners.training_set import Examples, MiniBatchSchedule, TrainingSet
from kinetrace.learners.trees import RandomForest
from kinetrace.operators import readings, sequences
from kinetrace.operators.blocks import CachedBlocks
from kinetrace.operators.joins import salted_join
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.splits import assign_folds, hold_out, is_held_out
from kinetrace.operators.windows import lag_features
from kinetrace.plans import corrections, neighbours, sensors, windows
from kinetrace.session import BATCH_BYTES_SETTING, new_scratch_path
from kinetrace.streaming.running import deduplicate_map_side
from tests.support import traffic


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_waveform_df(spark, num_rows: int, num_features: int):
    features_expr = f"transform(sequence(1, {num_features}), n -> sin(id * n)) features"
    return spark.range(num_rows).selectExpr(
        "id row_id", "int(id % 5 = 0) label", features_expr
    )


@pytest.mark.parametrize(
    "job",
    [
        sensors.median_filter,
        sensors.frame_spectral_features,
        sensors.frame_angle_features,
    ],
)
def test_sensor_jobs_shuffle_once_after_map_side_deduplication(spark, tiny_dir, job):
    plan = get_final_plan(job(spark, tiny_dir))
    assert plan.count("Exchange ") == 1 and "partial_collect_set" in plan
    assert "received_at" not in plan


def test_lags_scan_and_shuffle_the_features_once(spark, tiny_dir):
    plan = get_final_plan(windows.training_design(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_specialist_model_filter_is_pushed_down(spark, tiny_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(model,conv)" in get_final_plan(
        corrections.capped_override(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: lag_features(df, ["label"]),
        lambda df: add_row_numbers(df, keys=["subject"]),
        lambda df: sequences.smooth_short_runs(df, "label"),
        lambda df: salted_join(
            df, df.select("subject").distinct(), "subject", "row_id"
        ),
        assign_folds,
        readings.despike,
    ],
    ids=["lags", "positions", "smoothing", "join", "folds", "median"],
)
def test_single_subject_does_not_cause_partition_skew(spark, setting, operator):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    channels = (f"0.5D AS {channel}" for channel in readings.CHANNELS)
    df = spark.range(60_000).selectExpr(
        "id row_id",
        "id sample_no",
        "id div 100000 subject",
        "int(id div 100000) label",
        *channels,
    )
    partition_sizes = operator(df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 3


@pytest.mark.parametrize("size", [0, 1, 1003])
def test_is_held_out_matches_hold_out_without_shuffle(spark, size):
    df = spark.range(size).toDF("row_id")
    flagged_df = df.withColumn("held_out", is_held_out(df))
    assert sorted(flagged_df.collect()) == sorted(hold_out(df).collect())
    assert "Exchange" not in get_final_plan(flagged_df)


def test_map_side_deduplication_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(0, 9000, numPartitions=2).select((col("id") % 3).alias("key"))
    assert deduplicate_map_side(df, ["key"]).count() == 6


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path, setting):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    setting("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(spark, "job").startswith(str(tmp_path))


def test_random_forest_reuses_partitioned_samples_across_folds(spark):
    with TrainingSet(
        make_waveform_df(spark, 300, 8), [col("row_id") % 2, lit(1)]
    ) as data:
        RandomForest(trees=2).fit_all(data, [0])
        with traffic(spark) as metrics:
            RandomForest(trees=2).fit_all(data, [1])
    assert metrics["collected"] and not metrics["shuffled"]


def test_only_current_mini_batch_rows_are_sent_to_python(spark):
    def collect_rows(shards):
        return sorted(
            shards.total(
                lambda block: [*zip(block["row_id"], block["features"].tolist())]
            )
        )

    schedule = MiniBatchSchedule(epochs=2, turns=6, seed=1)
    with TrainingSet(make_waveform_df(spark, 300, 4)) as data:
        mini_batch = data.shards_in_turns(2, 1.0, schedule)(1, 4)
        expected = collect_rows(Examples.shards_in_turns(data, 2, 1.0, schedule)(1, 4))
        assert (
            collect_rows(mini_batch) == expected
            and 0 < mini_batch.source.count() == len(expected) < 100
        )


def test_large_aggregates_are_merged_before_collection_to_driver(spark):
    blocks = CachedBlocks(spark.sparkContext.parallelize(range(8), 8))
    array_size = 1 << 19
    with traffic(spark) as metrics:
        total = blocks.total(lambda value: np.full(array_size, value), 8 * array_size)
    assert (total == 28).all() and metrics["collected"] < 2 * total.nbytes


def get_max_batch_size(spark) -> int:
    wide_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "array_repeat(id, 1000) values"
    )
    sizes_df = wide_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    return sizes_df.agg(F.max("n")).first()[0]


@pytest.fixture
def unbounded(spark, setting):
    """Return the Spark session with the library's Arrow batch size limit unset."""
    setting(BATCH_BYTES_SETTING, "8m")
    spark.conf.unset(BATCH_BYTES_SETTING)
    return spark


def test_signal_feature_extraction_limits_arrow_batch_size(unbounded, tiny_dir):
    sensors.frame_time_features(unbounded, tiny_dir)
    assert get_max_batch_size(unbounded) < 9 << 20


def test_training_set_scan_limits_arrow_batch_size(unbounded):
    TrainingSet(make_waveform_df(unbounded, 10, 2)).scan()
    assert get_max_batch_size(unbounded) < 9 << 20


@pytest.mark.parametrize("share, most_shuffled", [(1.0, 0.01), (0.25, 0.5)])
def test_sharding_avoids_shuffle_for_large_sample_fractions(
    spark, share, most_shuffled
):
    def collect_ids_per_shard(shards):
        def get_partition_ids(blocks):
            return [[sorted(row_id for block in blocks for row_id in block["row_id"])]]

        return sorted(shards.total_of_partitions(get_partition_ids, 0))

    schedule = MiniBatchSchedule(epochs=1, turns=2, seed=1)
    with TrainingSet(make_waveform_df(spark, 600, 300)) as data:
        with traffic(spark) as metrics:
            get_shards = data.shards_in_turns(4, share, schedule)
        expected = collect_ids_per_shard(
            Examples.shards_in_turns(data, 4, share, schedule)(0, 1)
        )
        assert (
            collect_ids_per_shard(get_shards(0, 1)) == expected and len(expected) == 4
        )
    assert metrics["shuffled"] < most_shuffled * 600 * 300 * 4


def test_aggregate_over_few_partitions_is_finalised_on_executors(spark):
    blocks = CachedBlocks(spark.sparkContext.parallelize(range(4), 4))
    array_size = 1 << 16
    with traffic(spark) as metrics:
        total = blocks.total(
            lambda value: np.full(array_size, value), 8 * array_size, finish=np.sum
        )
    assert total == 6 * array_size and metrics["collected"] < array_size
