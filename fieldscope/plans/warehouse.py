"""Ready-made reports over the dealer warehouse and the shared star-schema tables.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``<folder>/<table>.parquet``), reads the tables it needs
whole and returns a lazy DataFrame (jobs that save a report return it read
back from the saved copy). They are the profiler's standard runs: the
combined profile, its halves, single-column operators, feed-file parsing and
inference, sinks, command-line jobs and the request queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.numbers import parse_number_text
from fieldscope.operators.changes import changed_values
from fieldscope.operators.correlation import correlations
from fieldscope.operators.crosstabs import associations, cross_frequencies
from fieldscope.operators.frequency import frequencies, value_counts, value_percentages
from fieldscope.operators.keys import keys_of_tables
from fieldscope.operators.outliers import group_outliers
from fieldscope.operators.overlaps import column_overlaps
from fieldscope.operators.overview import column_overview, top_values
from fieldscope.operators.roles import column_roles, split_roles
from fieldscope.operators.sketches import approx_distinct, approx_quantiles, approx_top_values, sampled_profile
from fieldscope.operators.spellings import spelling_variants
from fieldscope.operators.summary import column_summary, summaries, summaries_by_level
from fieldscope.plans import feeds
from fieldscope.plans.incremental import incremental_daily_profile, profile_drift, upsert_daily_profiles
from fieldscope.plans.job import (
    ALLSTATS,
    FREQ_ALL,
    FREQ_COUNT,
    FREQ_PERCENT,
    MEAN,
    Dataset,
    run_profile,
    split_inline_columns,
)
from fieldscope.plans.profile import profile, profile_categorical, profile_deduplicated, profile_tables
from fieldscope.plans.report import FREQUENCY, PERCENTAGE
from fieldscope.plans.requests import request_column_lists, run_request_queue, validate_profile_requests
from fieldscope.plans.screening import screen_into
from fieldscope.plans.stored_quantiles import store_days, stored_quartiles
from fieldscope.sources.delimited import lines_from_table, split_lines
from fieldscope.sources.feed_checks import (
    feed_file_checks,
    leading_fields,
    named_feed_lines,
    typed_legacy_lines,
)
from fieldscope.sources.sinks import CSV, PARQUET, read_report, scratch_path, write_report

ACTIVITY = "dealer_activity"
LINES = "dealer_lines"
SCORECARDS = "dealer_scorecards"
DEALERS = "dealers"
REQUESTS = "profile_requests"
DOMAIN_TABLES = (ACTIVITY, LINES, SCORECARDS, DEALERS, REQUESTS)
SHARED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders")
ACTIVITY_NUMBERS = ("deals", "revenue", "unit_price", "discount_rate", "rating", "trade_ins")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table read with the schema stored in its Parquet files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def feed_lines(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    return lines_from_table(table(spark, folder, LINES), file_name)


# -- single-column operators ---------------------------------------------------------------


def dealer_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dealer code (NULL one group), the code keeping its own type."""
    return value_counts(table(spark, folder, ACTIVITY), "dealer_code")


def channel_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and percent of all rows per sales channel, values compared exactly."""
    return value_percentages(table(spark, folder, ACTIVITY), "channel")


def unit_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of the unit price as one typed row."""
    return column_summary(table(spark, folder, ACTIVITY), "unit_price")


# -- report halves and listed columns ------------------------------------------------------


def activity_listed_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of a tinyint, a boolean and a date column, tabulated as listed."""
    return frequencies(table(spark, folder, ACTIVITY), ["rating", "financed", "booked_on"])


def scorecard_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every non-numeric scorecard column, without percentages."""
    return profile_categorical(table(spark, folder, SCORECARDS), stats=[FREQUENCY])


def dealer_tier_state_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of dealers per tier and per state, without counts."""
    return frequencies(table(spark, folder, DEALERS), ["tier", "state"], [PERCENTAGE])


def orders_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of every non-numeric orders column, strings and a timestamp together."""
    return profile_categorical(table(spark, folder, "orders"))


def activity_listed_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of an int, a decimal and a float column."""
    return summaries(table(spark, folder, ACTIVITY), ["deals", "revenue", "discount_rate"])


def activity_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of every numeric activity column, identifiers and tinyints included."""
    numeric, _ = split_roles(table(spark, folder, ACTIVITY))
    return summaries(table(spark, folder, ACTIVITY), numeric)


def nested_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the array, struct and binary activity columns by their text labels."""
    return frequencies(table(spark, folder, ACTIVITY), ["tags", "contact", "batch_tag"])


def numbers_as_text_summaries(df: DataFrame) -> DataFrame:
    """Summaries of text columns holding numbers: parsed first, non-numbers skipped."""
    return summaries(df, df.columns)


# -- whole-table profiles -------------------------------------------------------------------


def activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Combined profile of every activity column: the flagship report."""
    return profile(table(spark, folder, ACTIVITY))


def lineitem_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Combined profile of the shared lineitem fact table."""
    return profile(table(spark, folder, "lineitem"))


def activity_subset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of a caller's subset; a repeated name is reported once."""
    return profile(table(spark, folder, ACTIVITY), subset=["state", "revenue", "state"])


def activity_deduplicated_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile after collapsing re-delivered copies (rows equal in every column)."""
    return profile_deduplicated(table(spark, folder, ACTIVITY))


def domain_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each dealer table in one report tagged by table name."""
    return profile_tables(spark, {t: table(spark, folder, t) for t in DOMAIN_TABLES})


def shared_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each shared warehouse dimension and orders, tagged by table name."""
    return profile_tables(spark, {t: table(spark, folder, t) for t in SHARED_TABLES})


def domain_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Type and profiling role of each column of the dealer tables (schemas only)."""
    return column_roles(spark, {t: table(spark, folder, t) for t in DOMAIN_TABLES})


def activity_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Role, NULLs, distinct values and top value of each activity column."""
    return column_overview(table(spark, folder, ACTIVITY))


def activity_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent values of each non-numeric activity column."""
    return top_values(table(spark, folder, ACTIVITY), 5)


def activity_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The activity table exactly as stored: names, order, types and odd values kept."""
    return table(spark, folder, ACTIVITY)


# -- columns together -------------------------------------------------------------------------


def scorecard_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of scores and counts, to find questions that measure the same thing."""
    scorecards = table(spark, folder, SCORECARDS)
    return correlations(scorecards, split_roles(scorecards.drop("scorecard_id"))[0])


def activity_cross_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way frequencies of state and channel, dealer and financing, channel and rating."""
    return cross_frequencies(
        table(spark, folder, ACTIVITY), [("state", "channel"), ("dealer_code", "financed"), ("channel", "rating")]
    )


def activity_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the values of each two non-numeric activity columns go together."""
    activity = table(spark, folder, ACTIVITY)
    return associations(activity, split_roles(activity)[1])


def domain_column_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which text columns of the dealer tables share values, to see what joins."""
    return column_overlaps(spark, {t: table(spark, folder, t) for t in DOMAIN_TABLES})


def domain_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns identify a row of each dealer table, before joining or merging on them."""
    return keys_of_tables(spark, {t: table(spark, folder, t) for t in DOMAIN_TABLES})


def activity_summaries_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries per dealer, per channel, per dealer and channel, and of all activity."""
    return summaries_by_level(
        table(spark, folder, ACTIVITY),
        ACTIVITY_NUMBERS,
        [[], ["dealer_code"], ["channel"], ["dealer_code", "channel"]],
    )


def domain_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Text values of the dealer tables that differ only in case, white space or Unicode form."""
    return spelling_variants(spark, {t: table(spark, folder, t) for t in DOMAIN_TABLES})


# -- rows that need a look ---------------------------------------------------------------------


def dealer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Activities whose numbers stand out from the same dealer's others, as they distort means and maxima."""
    return group_outliers(table(spark, folder, ACTIVITY), "activity_id", "dealer_code", ACTIVITY_NUMBERS)


def scorecard_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every score or count that a resubmitted scorecard changed; a period is written with ``-`` or ``/``."""
    scorecards = table(spark, folder, SCORECARDS)
    numbers = split_roles(scorecards.drop("scorecard_id"))[0]
    record = [F.col("dealer_code"), F.replace(F.col("period"), F.lit("/"), F.lit("-"))]
    return changed_values(scorecards, record, "submitted_at", "scorecard_id", numbers)


def screened_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown codes and out-of-range numbers of each month; their activities go to a quarantine table."""
    return screen_into(
        table(spark, folder, ACTIVITY),
        "activity_id",
        "received_at",
        ["dealer_code", "state", "channel"],
        ACTIVITY_NUMBERS,
        scratch_path(spark, "screened-activity"),
    )


# -- shapes and quartiles ----------------------------------------------------------------------


def feed_value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of the values of every feed field, to see which ones keep it from being numeric."""
    return feeds.field_patterns(feed_lines(spark, folder))


def activity_stored_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of every numeric activity column per month and of all time, from one stored sketch per ingest day."""
    activity, state = table(spark, folder, ACTIVITY), scratch_path(spark, "quantiles")
    store_days(activity, "received_at", split_roles(activity)[0], state)
    return stored_quartiles(spark, state)


# -- estimates ------------------------------------------------------------------------------


def activity_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct(table(spark, folder, ACTIVITY))


def activity_approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_values(table(spark, folder, ACTIVITY), min_share=1.0)


def activity_approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(table(spark, folder, ACTIVITY))


def activity_sampled_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_profile(table(spark, folder, ACTIVITY), fraction=0.01)


# -- raw feed files -------------------------------------------------------------------------


def feed_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank feed line split on its own file's delimiter."""
    return split_lines(feed_lines(spark, folder)).select(
        "line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), F.col("field_count").cast("int"), "fields"
    )


def feed_named_lines(spark: SparkSession, folder: str) -> DataFrame:
    return named_feed_lines(feed_lines(spark, folder))


def feed_typed_legacy_lines(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = typed_legacy_lines(feed_lines(spark, folder))
    return rows


def feed_typed_legacy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine = typed_legacy_lines(feed_lines(spark, folder))
    return quarantine


def feed_checks(spark: SparkSession, folder: str) -> DataFrame:
    return feed_file_checks(feed_lines(spark, folder))


def feed_field_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-text frequencies of fields 1 to 3 over every non-blank line of every file."""
    df = leading_fields(feed_lines(spark, folder), 3)
    return frequencies(df, ["_1", "_2", "_3"])


def feed_number_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of fields 3 and 4 of every non-blank line, parsed where they are numbers."""
    df = leading_fields(feed_lines(spark, folder), 4)
    parsed = df.select(parse_number_text(F.col("_3")).alias("_3"), parse_number_text(F.col("_4")).alias("_4"))
    return summaries(parsed, ["_3", "_4"])


def feed_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.infer_feed_types(feed_lines(spark, folder))


def feed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Combined profile of every feed file after per-file type inference."""
    return feeds.profile_feeds(feed_lines(spark, folder))


def largest_feed_file(spark: SparkSession, folder: str) -> str:
    """Name of the feed file with most lines, ties to the smallest name (one row collected)."""
    counts = table(spark, folder, LINES).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("file_name")).first()["file_name"]


def largest_feed_typed(spark: SparkSession, folder: str, lossless: bool = False) -> DataFrame:
    """The largest feed file's kept lines retyped as inferred."""
    return feeds.apply_feed_types(feed_lines(spark, folder, largest_feed_file(spark, folder)), lossless)


def largest_feed_typed_lossless(spark: SparkSession, folder: str) -> DataFrame:
    return largest_feed_typed(spark, folder, lossless=True)


def feeds_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write every feed file as typed Parquet under a new scratch folder; list what was written."""
    return feeds.convert_feeds_to_parquet(feed_lines(spark, folder), scratch_path(spark, "typed-feeds"))


def legacy_declared_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of legacy feed lines read with the declared schema instead of inference."""
    rows, _ = typed_legacy_lines(feed_lines(spark, folder))
    return profile(rows.drop("line_id"))


def layout_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of all legacy and of all current feed files, under the declared field names."""
    return feeds.profile_layouts(feed_lines(spark, folder))


# -- sinks and command-line jobs ------------------------------------------------------------


def dealers_profile_parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The dealers profile saved as Parquet in a new folder and read back."""
    path = scratch_path(spark, "dealers-profile")
    write_report(profile(table(spark, folder, DEALERS)), path, PARQUET)
    return read_report(spark, path, PARQUET)


def awkward_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Channel and note frequencies saved as one '|'-delimited file and read back."""
    path = scratch_path(spark, "awkward-text")
    write_report(frequencies(table(spark, folder, ACTIVITY), ["channel", "note"]), path, CSV, "|")
    return read_report(spark, path, CSV, "|")


def _parquet_job(spark: SparkSession, folder: str, name: str, mode: str, columns: str | None = None) -> DataFrame:
    dataset = Dataset(table(spark, folder, name), text=False)
    target = scratch_path(spark, f"{name}{mode.replace(':', '-')}")
    inline = split_inline_columns(columns) if columns is not None else None
    return run_profile(spark, mode, dataset, target, PARQUET, columns=inline)


def allstats_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, ALLSTATS)


def allstats_activity_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The combined activity profile saved as delimited text by all tasks in parallel."""
    dataset = Dataset(table(spark, folder, ACTIVITY), text=False)
    return run_profile(spark, ALLSTATS, dataset, scratch_path(spark, "activity-text"), CSV, "|", single_file=False)


def freq_all_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, FREQ_ALL)


def freq_count_dealers_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, DEALERS, FREQ_COUNT)


def freq_percent_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, FREQ_PERCENT)


def mean_scorecards_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, SCORECARDS, MEAN)


def mean_activity_subset_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, MEAN, "deals;revenue;state;deals")


def freq_count_activity_listed_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, FREQ_COUNT, "rating;channel;rating")


def freq_percent_activity_listed_job(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_job(spark, folder, ACTIVITY, FREQ_PERCENT, "financed;state")



# -- the request queue ----------------------------------------------------------------------


def _report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: table(spark, folder, t) for t in (ACTIVITY, SCORECARDS, DEALERS)}


def request_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, ordered column names of every queued request."""
    return request_column_lists(table(spark, folder, REQUESTS))


def request_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem that would stop a queued request from running."""
    return validate_profile_requests(table(spark, folder, REQUESTS), _report_tables(spark, folder), feed_lines(spark, folder))


def request_queue_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every queued request into a new scratch folder; one outcome per request."""
    root = scratch_path(spark, "request-queue")
    return run_request_queue(
        spark,
        table(spark, folder, REQUESTS),
        _report_tables(spark, folder),
        feed_lines(spark, folder),
        f"{root}/reports",
        f"{root}/outcomes",
    )


# -- incremental profiles -------------------------------------------------------------------


def activity_profile_by_ingest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Profile built by merging per-ingest-day states (UTC date of received_at) into stored state."""
    activity = table(spark, folder, ACTIVITY)
    return incremental_daily_profile(activity, "received_at", scratch_path(spark, "activity-state"))


def daily_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each booked day, stored partitioned by day; reruns replace a day's rows."""
    return upsert_daily_profiles(table(spark, folder, ACTIVITY), "booked_on", scratch_path(spark, "daily-profiles"))


def activity_profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the profile of each booked day since the booked day before it."""
    return profile_drift(daily_activity_profiles(spark, folder), "booked_on")
