"""Queries compared with plain reference SQL run by DuckDB over the same tables."""

import pytest

from comparison import assert_frames_equal, duck
from tarmac.plans import congestion, legs


LEG_CASES = [
    (legs.delay_summary_stats, legs.DELAY_SUMMARY_STATS_SQL, ["column"]),
    (legs.distance_band_counts, legs.DISTANCE_BAND_COUNTS_SQL, ["band_index"]),
    (legs.route_delay_ranking, legs.ROUTE_DELAY_RANKING_SQL, ["rank"]),
    (legs.frequent_categories, legs.FREQUENT_CATEGORIES_SQL, ["rank"]),
    (legs.period_counts, legs.PERIOD_COUNTS_SQL, ["period"]),
    (legs.delay_trend_lines, legs.DELAY_TREND_LINES_SQL, ["feature"]),
    (legs.delay_box_stats, legs.DELAY_BOX_STATS_SQL, ["group"]),
    (legs.leg_dedupe, legs.LEG_DEDUPE_SQL, ["FlightLegUtcId"]),
    (legs.top_origin_legs, legs.TOP_ORIGIN_LEGS_SQL, ["FlightLegUtcId"]),
    (legs.delay_histogram, legs.DELAY_HISTOGRAM_SQL, ["bin"]),
    (legs.column_null_profile, legs.COLUMN_NULL_PROFILE_SQL, ["column"]),
    (legs.numeric_correlation_matrix, legs.NUMERIC_CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (legs.target_correlations, legs.TARGET_CORRELATIONS_SQL, ["rank"]),
    (legs.long_flight_profile, legs.LONG_FLIGHT_PROFILE_SQL, ["kind", "rank"]),
    (legs.delay_density, legs.DELAY_DENSITY_SQL, ["point"]),
    (congestion.congestion_window_selection, congestion.CONGESTION_WINDOW_SELECTION_SQL, ["direction", "window_minutes"]),
    (legs.leg_listing, legs.LEG_LISTING_SQL, ["leg_key", "minutes_late", "arrival_day", "runway"]),
]


@pytest.mark.parametrize("job,sql,key", LEG_CASES, ids=[c[0].__name__ for c in LEG_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leg_query_equals_reference_sql(spark, data_root, job, sql, key, folder):
    root = f"{data_root}/{folder}"
    assert_frames_equal(job(spark, root).toPandas(), duck(root, sql), key)
