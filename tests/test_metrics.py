"""Engagement, quality, history and network jobs compared with reference SQL at sf0.01 and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from playmart import jobs
from playmart.plans import engagement_sql as e
from playmart.plans import quality_sql as q
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir

CASES = [
    ("listening_time_by_level", e.LISTENING_TIME_BY_LEVEL_SQL),
    ("plays_per_day_by_level", e.PLAYS_PER_DAY_BY_LEVEL_SQL),
    ("hourly_play_profile", e.HOURLY_PLAY_PROFILE_SQL),
    ("plays_by_user_state", e.PLAYS_BY_USER_STATE_SQL),
    ("user_agent_platforms", e.USER_AGENT_PLATFORMS_SQL),
    ("page_activity_daily", e.PAGE_ACTIVITY_DAILY_SQL),
    ("adverts_per_free_user", e.ADVERTS_PER_FREE_USER_SQL),
    ("daily_active_users", e.DAILY_ACTIVE_USERS_SQL),
    ("upgrade_funnel", e.UPGRADE_FUNNEL_SQL),
    ("session_summary", e.SESSION_SUMMARY_SQL),
    ("user_activity_summary", e.USER_ACTIVITY_SUMMARY_SQL),
    ("churned_users", e.CHURNED_USERS_SQL),
    ("weekly_cohort_retention", e.WEEKLY_COHORT_RETENTION_SQL),
    ("rolling_7day_active_users", e.ROLLING_7DAY_ACTIVE_USERS_SQL),
    ("new_vs_returning_users", e.NEW_VS_RETURNING_USERS_SQL),
    ("artist_reach", e.ARTIST_REACH_SQL),
    ("release_decade_share", e.RELEASE_DECADE_SHARE_SQL),
    ("top_songs_per_week", e.TOP_SONGS_PER_WEEK_SQL),
    ("favourite_artist_per_user", e.FAVOURITE_ARTIST_PER_USER_SQL),
    ("duplicate_event_report", q.DUPLICATE_EVENT_REPORT_SQL),
    ("match_rate_by_day", q.MATCH_RATE_BY_DAY_SQL),
    ("unmatched_plays_report", q.UNMATCHED_PLAYS_REPORT_SQL),
    ("song_id_conflicts", q.SONG_ID_CONFLICTS_SQL),
    ("join_key_conflicts", q.JOIN_KEY_CONFLICTS_SQL),
    ("artist_location_conflicts", q.ARTIST_LOCATION_CONFLICTS_SQL),
    ("scan_json_tree", q.SCAN_JSON_TREE_SQL),
    ("dim_user_history", q.DIM_USER_HISTORY_SQL),
    ("level_transitions", q.LEVEL_TRANSITIONS_SQL),
    ("artist_coplay_pairs", q.ARTIST_COPLAY_PAIRS_SQL),
    ("song_transitions", q.SONG_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    source = scale_dir(scale)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_for(source), sql))


def test_session_gaps_equal_a_brute_force_count(spark, sf001):
    import bisect

    from playmart.plans.engagement import GAP_BINS_MINUTES
    from playmart.sources.tables import read_source, typed_events
    ev = typed_events(read_source(spark, sf001, "log_events"))
    pdf = (ev.where("ts IS NOT NULL AND userId IS NOT NULL").select("userId", "ts").distinct()
           .toPandas().sort_values(["userId", "ts"]))
    want = {}
    for _, g in pdf.groupby("userId"):
        ts = list(g.ts)
        for a, b in zip(ts, ts[1:]):
            lo = GAP_BINS_MINUTES[bisect.bisect_right(GAP_BINS_MINUTES, (b - a) / 60000.0) - 1]
            want[lo] = want.get(lo, 0) + 1
    got = {r.bin_start: r.gaps for r in jobs.session_gap_distribution(spark, sf001).collect()}
    assert got == want
