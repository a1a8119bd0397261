"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    if ordered:
        assert spark_rows == duck_rows
        return
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert not only_spark and not only_duck, (
        f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows; "
        f"only in spark: {only_spark}; only in duckdb: {only_duck}")
