"""Reading raw feed lines into named or typed columns, and checking feed files.

Two layouts exist: legacy files with four fields (state, dealer code, deals,
revenue) and current files with six (the same, then booked day and channel).
A file's layout is the field count of its first non-blank line; lines of
another count are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.text import split_fields, strip_carriage_return
from fieldscope.sources.delimited import regular_lines, split_lines

# Field names of the two feed layouts, by field count.
LEGACY_FIELDS = ("state", "dealer_code", "deals", "revenue")
CURRENT_FIELDS = ("state", "dealer_code", "deals", "revenue", "booked_on", "channel")
INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def named_feed_lines(lines: DataFrame) -> DataFrame:
    """Kept lines of 4- and 6-field files as text columns named by position.

    Four-field lines leave ``booked_on`` and ``channel`` NULL; files of any
    other width give no rows. A header line is ordinary data.
    """
    return lines_with_layout(lines).drop("layout")


def lines_with_layout(lines: DataFrame) -> DataFrame:
    """``named_feed_lines`` with each file's field count as ``layout``."""
    kept, _ = regular_lines(split_lines(lines))
    kept = kept.filter(F.col("width").isin(len(LEGACY_FIELDS), len(CURRENT_FIELDS)))
    return kept.select(
        "line_id",
        "file_name",
        F.col("width").cast("int").alias("layout"),
        *[F.get("fields", i).alias(name) for i, name in enumerate(CURRENT_FIELDS)],
    )


def typed_legacy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of four-field files read with a declared schema.

    Schema: ``state string, dealer_code string, deals int, revenue
    decimal(10,0)``. ``deals`` must be an optional sign and digits within
    int range; ``revenue`` plain decimal text, rounded half-up to whole units
    and at most ten whole digits. Empty fields are NULL. Lines of another
    field count or with a field that fails its type go to the quarantine
    with ``(line_id, reason)``.
    """
    split = split_lines(lines)
    kept, set_aside = regular_lines(split)
    legacy = kept.filter(F.col("width") == len(LEGACY_FIELDS))
    deals_text, revenue_text = F.get("fields", 2), F.get("fields", 3)
    deals = F.when(deals_text.rlike(INT_TEXT), deals_text.try_cast("int"))
    revenue = F.when(revenue_text.rlike(DECIMAL_TEXT), revenue_text.try_cast("decimal(10,0)"))
    checked = legacy.select(
        "line_id",
        F.get("fields", 0).alias("state"),
        F.get("fields", 1).alias("dealer_code"),
        deals.alias("deals"),
        revenue.alias("revenue"),
        (deals_text.isNotNull() & deals.isNull()).alias("_bad_deals"),
        (revenue_text.isNotNull() & revenue.isNull()).alias("_bad_revenue"),
    )
    rows = checked.filter(~F.col("_bad_deals") & ~F.col("_bad_revenue")).select(
        "line_id", "state", "dealer_code", "deals", "revenue"
    )
    bad_fields = checked.filter(F.col("_bad_deals") | F.col("_bad_revenue")).select(
        "line_id",
        F.when(F.col("_bad_deals"), F.lit("deals is not an int")).otherwise(F.lit("revenue is not a decimal(10,0)")).alias("reason"),
    )
    ragged = set_aside.filter(F.col("width") == len(LEGACY_FIELDS)).select(
        "line_id", F.concat(F.lit("field count "), F.col("field_count").cast("string"), F.lit(", expected 4")).alias("reason")
    )
    return rows, bad_fields.unionByName(ragged)


def feed_file_checks(lines: DataFrame) -> DataFrame:
    """One row per feed file with its line counts, width and header check.

    ``lines`` counts all lines; ``blank_lines`` those empty once a trailing
    carriage return is removed; ``width`` is the field count of the first
    non-blank line; ``ragged_lines`` counts non-blank lines of another count;
    ``repeated_lines`` counts non-blank lines whose text appeared earlier in
    the file; ``crlf`` tells whether any line ends in a carriage return;
    ``has_header`` whether the first non-blank line's second field is
    exactly ``dealer``.

    Lines are read once and counted by ``(file, text)`` with their first
    line number; everything else is derived from those counts, and each
    distinct text is split only once. Repeats need no ordering: a text seen
    ``k`` times adds ``k - 1``.
    """
    text = strip_carriage_return(F.col("line"))
    texts = lines.groupBy("file_name", "sep", text.alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").alias("first_no"),
        F.bool_or(F.col("line").endswith("\r")).alias("crlf"),
    )
    blank = F.col("text") == ""
    fields = F.when(~blank, split_fields(F.col("text"), F.col("sep")))
    described = texts.select(
        "file_name",
        "n",
        "first_no",
        "crlf",
        F.size(fields).alias("fc"),
        F.get(fields, 1).alias("f2"),
        F.when(~blank, F.col("n") - 1).otherwise(F.lit(0)).alias("rep"),
    ).withColumn("fc", F.when(F.col("fc") >= 0, F.col("fc")))
    # Per file and field count (blank lines form the NULL count): few rows per file.
    by_count = described.groupBy("file_name", "fc").agg(
        F.sum("n").alias("n"),
        F.min(F.struct("first_no", "f2")).alias("first"),
        F.sum("rep").alias("rep"),
        F.bool_or("crlf").alias("crlf"),
    )
    known = F.col("fc").isNotNull()
    per_file = by_count.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("blank_lines"),
        F.sum("rep").alias("repeated_lines"),
        F.bool_or("crlf").alias("crlf"),
        F.min(F.when(known, F.struct(F.col("first.first_no").alias("no"), F.col("fc").alias("w"), F.col("first.f2").alias("f2")))).alias("_first"),
        # One entry per distinct field count of the file.
        F.collect_list(F.when(known, F.struct(F.col("fc").alias("w"), F.col("n").alias("n")))).alias("_counts"),
    )
    ragged = F.aggregate(
        F.filter("_counts", lambda c: c["w"] != F.col("_first.w")), F.lit(0).cast("long"), lambda acc, c: acc + c["n"]
    )
    return per_file.select(
        "file_name",
        F.col("lines").cast("long").alias("lines"),
        F.col("blank_lines").cast("long").alias("blank_lines"),
        F.col("_first.w").cast("int").alias("width"),
        ragged.cast("long").alias("ragged_lines"),
        F.col("repeated_lines").cast("long").alias("repeated_lines"),
        F.col("crlf"),
        F.coalesce(F.col("_first.f2") == F.lit("dealer"), F.lit(False)).alias("has_header"),
    )


def leading_fields(lines: DataFrame, count: int) -> DataFrame:
    """The first ``count`` fields of every non-blank line as ``_1.._count`` (missing: NULL).

    Header and ragged lines are included.
    """
    split = split_lines(lines)
    return split.select(*[F.get("fields", i).alias(f"_{i + 1}") for i in range(count)])
