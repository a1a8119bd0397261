"""Dense ids, constraints, key audits and atomic table replacement."""

import pytest
from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.operators.keys import audit_key, dense_ids, enforce_not_null
from playmart.sources.warehouse import Warehouse


def test_dense_ids_are_a_permutation_and_repeatable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1013).alias("a"),
                                     (F.col("id") % 3).alias("b")).distinct()
    n = df.count()
    first = dense_ids(df, ["a", "b"], parts=13)
    ids = sorted(r.id for r in first.collect())
    assert ids == list(range(n))
    again = {(r.a, r.b): r.id for r in dense_ids(df.repartition(5), ["a", "b"], parts=13)
             .collect()}
    assert again == {(r.a, r.b): r.id for r in first.collect()}


def test_dense_ids_start_and_distinct(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "a int")
    out = dense_ids(df, ["a"], start=100, distinct=True).collect()
    assert sorted((r.id, r.a) for r in out) == [(100, 1), (101, 2), (102, None)]


def test_numbering_shuffles_rows_once_and_keeps_order(spark, sf0001):
    fact = jobs.build_fact_songplay(spark, sf0001)
    times = [r.start_time for r in fact.orderBy("id").select("start_time").collect()]
    assert times == sorted(times)
    df = spark.range(1000).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"))
    shuffled = df.repartitionByRange(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()).distinct()
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_enforce_not_null_fails_the_job(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y")], "user_id int, s string")
    with pytest.raises(Exception, match="required"):
        enforce_not_null(df, ["user_id"], "fact_songplay").collect()


def test_audit_key_lists_null_and_repeated(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    got = sorted((r.key_value, r.n_rows) for r in audit_key(df, "id", "t").collect()
                 if r.key_value is not None)
    assert got == [("1", 2)]
    assert audit_key(df, "id", "t").where(F.col("key_value").isNull()).count() == 1


def test_replace_is_atomic_and_reread(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "test_atomic")
    spec = schemas.dim_user()
    rows = spark.createDataFrame([(1, "a", "b", "F", "free")], spec.schema())
    wh.replace(spec, rows)
    # Made up for the test: a write that fails part-way, as a stopped job would.
    broken = spark.createDataFrame([(2, "c", "d", "M", "paid")], spec.schema()).withColumn(
        "id", F.raise_error(F.lit("stopped during the write")).cast("int"))
    with pytest.raises(Exception):
        wh.replace(spec, broken)
    assert [r.id for r in wh.table("dim_user").collect()] == [1]


def test_bucketed_time_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh2"), "test_bucketed", buckets=4)
    spec = schemas.dim_time()
    df = spark.sql("SELECT TIMESTAMP_NTZ '2025-11-01 00:00:00' + make_dt_interval(0, 0, 0, id) "
                   "AS start_time, 0 hour, 1 day, 44 week, 11 month, 2025 year, 6 weekday "
                   "FROM range(100)")
    wh.replace(spec, df)
    version = wh.current_version("dim_time")
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED `test_bucketed`.`{version}`").collect()
    text = " ".join(f"{r[0]} {r[1]}" for r in detail)
    assert "Num Buckets 4" in text and "start_time" in text
    assert wh.table("dim_time").count() == 100
