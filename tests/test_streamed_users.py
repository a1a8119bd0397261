"""The merge of streamed events into the user dimension, stopped at its weak points, and the files
that streams write."""

import pytest

from playmart.sources.warehouse import Warehouse
from playmart.streaming.events import run_until_caught_up, user_merge_batches


def _events(spark, *rows):
    # Made up for the test: user, time and level of events.
    return spark.createDataFrame(
        [(u, ts, "Ann", "Lee", "F", level) for u, ts, level in rows],
        "userId int, ts bigint, firstName string, lastName string, gender string, level string")


@pytest.mark.parametrize("step", ["new_version", "publish_files"])
def test_a_stop_loses_no_user(spark, tmp_path, monkeypatch, step):
    wh = Warehouse(spark, str(tmp_path), f"streamed_users_{step}")
    merge = user_merge_batches(wh, buckets=2)
    merge(_events(spark, *((u, 1, "free") for u in range(6))), 0)
    second = _events(spark, (0, 2, "paid"), (9, 2, "free"))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError):
            merge(second, 1)
    assert wh.table("dim_user").count() == 6
    merge(second, 1)
    assert {(r.id, r.level) for r in wh.table("dim_user").collect()} == \
        {(0, "paid"), (9, "free"), *((u, "free") for u in range(1, 6))}


def test_a_bucket_of_users_is_one_file(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "user_buckets")
    users = _events(spark, *((u, 1, "free") for u in range(300))).repartition(5)
    user_merge_batches(wh, buckets=2)(users, 0)
    user_merge_batches(wh, buckets=2)(users, 1)
    for bucket in range(2):
        assert len(list(tmp_path.glob(f"dim_user_state/*/_bucket={bucket}/*.parquet"))) == 2


@pytest.mark.parametrize("partitions", [None, 3])
def test_state_is_kept_in_few_parts(spark, tmp_path, partitions):
    _events(spark, (1, 1, "free"), (1, 1, "free"), (2, 1, "free")).write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("userId int, ts bigint").parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = run_until_caught_up(rows.dropDuplicates(), f"{tmp_path}/checkpoint", None, "append", "parquet",
                                    f"{tmp_path}/out", partitions)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = query.recentProgress[0].stateOperators[0].numShufflePartitions
    assert parts == (partitions or spark.sparkContext.defaultParallelism)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
