"""Results do not depend on the session time zone: times are UTC wall-clock values."""

from playmart import jobs
from tests.compare import assert_same_rows, rows_of_spark


def test_time_parts_ignore_the_session_time_zone(spark, sf0001):
    names = ["build_dim_time", "avg_plays_per_weekday", "daily_active_users", "session_summary",
             "hourly_play_profile", "weekly_cohort_retention"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: rows_of_spark(getattr(jobs, n)(spark, sf0001)) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for n in names:
            assert_same_rows(rows_of_spark(getattr(jobs, n)(spark, sf0001)), utc[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
