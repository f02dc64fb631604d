"""Warehouse reports at sf0.01 against DuckDB SQL stating the same results."""

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from fieldscope.plans import report_sql as R
from fieldscope.plans import warehouse as wh

CASES = {
    "dealer_code_counts": (wh.dealer_code_counts, R.DEALER_CODE_COUNTS_SQL),
    "channel_percentages": (wh.channel_percentages, R.CHANNEL_PERCENTAGES_SQL),
    "unit_price_summary": (wh.unit_price_summary, R.UNIT_PRICE_SUMMARY_SQL),
    "listed_frequencies": (wh.activity_listed_frequencies, R.ACTIVITY_LISTED_FREQUENCIES_SQL),
    "scorecard_counts": (wh.scorecard_value_counts, R.SCORECARD_VALUE_COUNTS_SQL),
    "tier_state_percentages": (wh.dealer_tier_state_percentages, R.DEALER_TIER_STATE_PERCENTAGES_SQL),
    "orders_frequencies": (wh.orders_frequencies, R.ORDERS_FREQUENCIES_SQL),
    "listed_summaries": (wh.activity_listed_summaries, R.ACTIVITY_LISTED_SUMMARIES_SQL),
    "activity_summaries": (wh.activity_summaries, R.ACTIVITY_SUMMARIES_SQL),
    "activity_profile": (wh.activity_profile, R.ACTIVITY_PROFILE_SQL),
    "lineitem_profile": (wh.lineitem_profile, R.LINEITEM_PROFILE_SQL),
    "subset_profile": (wh.activity_subset_profile, R.ACTIVITY_SUBSET_PROFILE_SQL),
    "deduplicated_profile": (wh.activity_deduplicated_profile, R.ACTIVITY_DEDUPLICATED_PROFILE_SQL),
    "nested_frequencies": (wh.nested_value_frequencies, R.NESTED_VALUE_FREQUENCIES_SQL),
    "parquet_round_trip": (wh.dealers_profile_parquet_round_trip, R.DEALERS_PROFILE_SQL),
    "text_round_trip": (wh.awkward_text_round_trip, R.AWKWARD_TEXT_FREQUENCIES_SQL),
    "allstats_job": (wh.allstats_activity_job, R.ACTIVITY_PROFILE_SQL),
    "freq_all_job": (wh.freq_all_activity_job, R.ACTIVITY_FREQUENCIES_SQL),
    "freq_count_job": (wh.freq_count_dealers_job, R.DEALERS_COUNTS_SQL),
    "freq_percent_job": (wh.freq_percent_activity_job, R.ACTIVITY_PERCENTAGES_SQL),
    "mean_job": (wh.mean_scorecards_job, R.SCORECARD_SUMMARIES_SQL),
    "mean_subset_job": (wh.mean_activity_subset_job, R.ACTIVITY_SUBSET_SUMMARIES_SQL),
    "freq_count_listed_job": (wh.freq_count_activity_listed_job, R.RATING_CHANNEL_COUNTS_SQL),
    "freq_percent_listed_job": (wh.freq_percent_activity_listed_job, R.FINANCED_STATE_PERCENTAGES_SQL),
    "top_values": (wh.activity_top_values, R.ACTIVITY_TOP_VALUES_SQL),
    "column_overview": (wh.activity_column_overview, R.ACTIVITY_OVERVIEW_SQL),
    "request_column_lists": (wh.request_columns, R.REQUEST_COLUMN_LISTS_SQL),
    "daily_profiles": (wh.daily_activity_profiles, R.DAILY_ACTIVITY_PROFILES_SQL),
    "shared_tables": (wh.shared_tables_profile, R.SHARED_TABLES_PROFILE_SQL),
    "domain_tables": (wh.domain_tables_profile, R.DOMAIN_TABLES_PROFILE_SQL),
}

# Means and deviations of 13-digit identifiers differ in the last bits with summation order.
TOLERANCE = 1e-7


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name):
    fn, sql = CASES[name]
    folder = data_dir("sf0.01")
    got = [tuple(r) for r in fn(spark, folder).collect()]
    _, expected = duckdb_rows(sql, folder)
    assert_same_rows(got, expected, TOLERANCE)


def test_scan_keeps_everything(spark):
    import pyarrow.parquet as pq

    folder = data_dir("sf0.01")
    df = wh.activity_scan(spark, folder)
    arrow = pq.read_table(f"{folder}/dealer_activity.parquet")
    assert df.columns == arrow.column_names
    assert df.count() == arrow.num_rows
    assert [f.dataType.simpleString() for f in df.schema][:10] == [
        "bigint", "string", "string", "string", "int", "decimal(12,2)", "double", "float", "tinyint", "smallint",
    ]


def test_incremental_merge_equals_profile(spark, tmp_path):
    """Batches merged in two runs (and one batch replayed) give the whole-table profile."""
    from pyspark.sql import functions as F

    from fieldscope.functions.labels import utc_date
    from fieldscope.operators.roles import split_roles
    from fieldscope.plans.incremental import merge_batches, report_from_state, store_batch

    folder = data_dir("sf0.01")
    activity = wh.table(spark, folder, wh.ACTIVITY)
    day = utc_date(F.col("received_at"))
    state = str(tmp_path / "state")
    first = merge_batches(activity.filter(day < F.lit("2026-01-01").cast("date")), day, state)
    second = merge_batches(activity, day, state)
    assert first and second and not set(first) & set(second)
    assert merge_batches(activity, day, state) == []
    numeric, categorical = split_roles(activity)
    replay = first[0]
    store_batch(activity.filter(day.cast("string") == replay), replay, state, numeric, categorical)
    got = [tuple(r) for r in report_from_state(spark, state, numeric, categorical).collect()]
    _, expected = duckdb_rows(R.ACTIVITY_PROFILE_CENTRED_SQL, folder)
    assert_same_rows(got, expected, 1e-7)


def test_daily_upsert_replaces_days(spark, tmp_path):
    from fieldscope.plans.incremental import upsert_daily_profiles
    from fieldscope.plans.profile import profile

    folder = data_dir("sf0.01")
    activity = wh.table(spark, folder, wh.ACTIVITY)
    target = str(tmp_path / "daily")
    upsert_daily_profiles(activity, "booked_on", target)
    once = sorted(map(repr, spark.read.parquet(target).select("booked_on", "Column_Name", "Column_Value", "Stats_Type").collect()))
    one_day = activity.filter("booked_on = DATE'2025-06-01'")
    stored = upsert_daily_profiles(one_day, "booked_on", target)
    again = sorted(map(repr, stored.select("booked_on", "Column_Name", "Column_Value", "Stats_Type").collect()))
    assert once == again
    day_rows = {tuple(r[1:]) for r in stored.filter("booked_on = DATE'2025-06-01'").collect()}
    direct = {tuple(r) for r in profile(one_day.drop("booked_on")).collect()}
    assert {r[:3] for r in day_rows} == {r[:3] for r in direct}
