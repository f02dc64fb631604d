"""DuckDB SQL stating what the warehouse reports return, used to test them.

Each constant is one query over the tables registered as views under their
own names. Percentages use exact integer half-up rounding; timestamps are
shown in UTC without trailing fraction zeros; structs leave NULL fields out,
matching the profiler's labels.
"""

from __future__ import annotations

# DuckDB text label of a value per type family (see fieldscope.functions.labels).
_TIMESTAMP_TZ = "rtrim(rtrim(strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
_TIMESTAMP = "rtrim(rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"


def _label(column: str, kind: str) -> str:
    c = f'"{column}"'
    if kind == "timestamptz":
        return _TIMESTAMP_TZ.format(c=c)
    if kind == "timestamp":
        return _TIMESTAMP.format(c=c)
    if kind == "binary":
        return f"hex({c})"
    if kind.startswith("struct:"):
        fields = kind.split(":", 1)[1].split(",")
        parts = ", ".join(
            f"CASE WHEN {c}.\"{f}\" IS NOT NULL THEN '\"{f}\":' || to_json({c}.\"{f}\") END" for f in fields
        )
        return f"CASE WHEN {c} IS NULL THEN NULL ELSE '{{' || concat_ws(',', {parts}) || '}}' END"
    if kind == "list":
        return f"CAST(to_json({c}) AS VARCHAR)"
    return f"CAST({c} AS VARCHAR)"


def frequency_sql(table: str, columns: list[tuple[str, str]], stats=("Frequency", "Percentage"), where: str = "") -> str:
    """Frequency report SQL: one branch per column, exact half-up percentages."""
    branches = []
    for name, kind in columns:
        counts = (
            f"SELECT {_label(name, kind)} AS v, count(*) AS n, sum(count(*)) OVER () AS total "
            f"FROM {table} {where} GROUP BY 1"
        )
        for s in stats:
            value = "n::DOUBLE" if s == "Frequency" else "((n * 20000 + total) // (2 * total))::DOUBLE / 100"
            branches.append(
                f"SELECT '{name}' AS Column_Name, v AS Column_Value, '{s}' AS Stats_Type, {value} AS Stats_Value FROM ({counts})"
            )
    return "\nUNION ALL\n".join(branches)


def summary_sql(
    table: str, columns: list[str], where: str = "", expr: dict[str, str] | None = None, centred: bool = False
) -> str:
    """Summary report SQL: five rows per column over the values as doubles.

    ``centred`` computes the deviation of values minus their mean (two
    passes), which stays exact for large values with a small spread.
    """
    expr = expr or {}
    branches = []
    for name in columns:
        x = expr.get(name, f'CAST("{name}" AS DOUBLE)')
        spread = f"stddev_samp({x} - (SELECT avg({x}) FROM {table} {where}))" if centred else f"stddev_samp({x})"
        stats = {
            "count": f"count({x})::DOUBLE",
            "mean": f"avg({x})",
            "stddev": spread,
            "min": f"min({x})",
            "max": f"CASE WHEN bool_or(isnan({x})) THEN 'NaN'::DOUBLE ELSE max({x}) END",
        }
        for s, e in stats.items():
            branches.append(
                f"SELECT '{name}' AS Column_Name, 'Number' AS Column_Value, '{s}' AS Stats_Type, "
                f"CAST({e} AS DOUBLE) AS Stats_Value FROM {table} {where}"
            )
    return "\nUNION ALL\n".join(branches)


def profile_sql(table: str, numeric: list[str], categorical: list[tuple[str, str]], centred: bool = False) -> str:
    parts = []
    if categorical:
        parts.append(frequency_sql(table, categorical))
    if numeric:
        parts.append(summary_sql(table, numeric, centred=centred))
    return "\nUNION ALL\n".join(parts)


def tagged_profile_sql(tables: dict[str, tuple[list[str], list[tuple[str, str]]]]) -> str:
    """Profiles of several tables stacked, each tagged by its name in a first column."""
    parts = [
        f"SELECT '{name}' AS table_name, * FROM ({profile_sql(name, numeric, categorical)})"
        for name, (numeric, categorical) in tables.items()
    ]
    return "\nUNION ALL\n".join(parts)


# Column roles and label kinds of the dealer tables.
ACTIVITY_NUMERIC = ["activity_id", "deals", "revenue", "unit_price", "discount_rate", "rating", "trade_ins"]
ACTIVITY_CATEGORICAL = [
    ("dealer_code", "text"),
    ("state", "text"),
    ("channel", "text"),
    ("financed", "text"),
    ("booked_at", "timestamptz"),
    ("booked_on", "text"),
    ("received_at", "timestamptz"),
    ("note", "text"),
    ("tags", "list"),
    ("contact", "struct:region,phone_ok"),
    ("batch_tag", "binary"),
]
DEALERS_NUMERIC = ["credit_limit"]
DEALERS_CATEGORICAL = [
    ("dealer_code", "text"),
    ("dealer_name", "text"),
    ("state", "text"),
    ("tier", "text"),
    ("opened_on", "text"),
    ("active", "text"),
]
SCORECARD_NUMERIC = ["scorecard_id"] + [f"q{i:02d}" for i in range(1, 49)] + [f"k{i:02d}" for i in range(1, 17)]
SCORECARD_CATEGORICAL = [("dealer_code", "text"), ("period", "text"), ("submitted_at", "timestamptz"), ("comment", "text")]
LINEITEM_NUMERIC = [
    "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
    "l_quantity", "l_extendedprice", "l_discount", "l_tax",
]
LINEITEM_CATEGORICAL = [("l_returnflag", "text"), ("l_linestatus", "text"), ("l_shipdate", "timestamp")]
ORDERS_CATEGORICAL = [("o_orderstatus", "text"), ("o_orderpriority", "text"), ("o_orderdate", "timestamp")]

DEALER_CODE_COUNTS_SQL = 'SELECT dealer_code, count(*) AS "Frequency" FROM dealer_activity GROUP BY 1'

CHANNEL_PERCENTAGES_SQL = """
SELECT channel, n AS "Frequency",
       (((n * 20000 + total) // (2 * total)) / 100)::DECIMAL(10,2) AS "Percentage"
FROM (SELECT channel, count(*) AS n, sum(count(*)) OVER () AS total FROM dealer_activity GROUP BY 1)
"""

UNIT_PRICE_SUMMARY_SQL = """
SELECT count(unit_price) AS "count", avg(unit_price) AS mean, stddev_samp(unit_price) AS stddev,
       min(unit_price) AS "min", max(unit_price) AS "max"
FROM dealer_activity
"""

ACTIVITY_LISTED_FREQUENCIES_SQL = frequency_sql(
    "dealer_activity", [("rating", "text"), ("financed", "text"), ("booked_on", "text")]
)
SCORECARD_VALUE_COUNTS_SQL = frequency_sql("dealer_scorecards", SCORECARD_CATEGORICAL, ("Frequency",))
DEALER_TIER_STATE_PERCENTAGES_SQL = frequency_sql("dealers", [("tier", "text"), ("state", "text")], ("Percentage",))
ORDERS_FREQUENCIES_SQL = frequency_sql("orders", ORDERS_CATEGORICAL)
ACTIVITY_LISTED_SUMMARIES_SQL = summary_sql("dealer_activity", ["deals", "revenue", "discount_rate"])
ACTIVITY_SUMMARIES_SQL = summary_sql("dealer_activity", ACTIVITY_NUMERIC)
NESTED_VALUE_FREQUENCIES_SQL = frequency_sql(
    "dealer_activity", [("tags", "list"), ("contact", "struct:region,phone_ok"), ("batch_tag", "binary")]
)
ACTIVITY_PROFILE_SQL = profile_sql("dealer_activity", ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL)
ACTIVITY_PROFILE_CENTRED_SQL = profile_sql("dealer_activity", ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL, centred=True)
ACTIVITY_SUMMARIES_CENTRED_SQL = summary_sql("dealer_activity", ACTIVITY_NUMERIC, centred=True)
EVENTS_PROFILE_CENTRED_SQL = profile_sql(
    "events",
    ["event_id", "user_id", "value"],
    [("event_type", "text"), ("props", "text"), ("ts", "timestamp")],
    centred=True,
)
LINEITEM_PROFILE_SQL = profile_sql("lineitem", LINEITEM_NUMERIC, LINEITEM_CATEGORICAL)
ACTIVITY_SUBSET_PROFILE_SQL = profile_sql("dealer_activity", ["revenue"], [("state", "text")])
ACTIVITY_DEDUPLICATED_PROFILE_SQL = profile_sql(
    "(SELECT DISTINCT * FROM dealer_activity)", ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL
)
DEALERS_PROFILE_SQL = profile_sql("dealers", DEALERS_NUMERIC, DEALERS_CATEGORICAL)
AWKWARD_TEXT_FREQUENCIES_SQL = frequency_sql("dealer_activity", [("channel", "text"), ("note", "text")])
SCORECARD_SUMMARIES_SQL = summary_sql("dealer_scorecards", SCORECARD_NUMERIC)
ACTIVITY_FREQUENCIES_SQL = frequency_sql("dealer_activity", ACTIVITY_CATEGORICAL)
ACTIVITY_PERCENTAGES_SQL = frequency_sql("dealer_activity", ACTIVITY_CATEGORICAL, ("Percentage",))
DEALERS_COUNTS_SQL = frequency_sql("dealers", DEALERS_CATEGORICAL, ("Frequency",))
ACTIVITY_SUBSET_SUMMARIES_SQL = summary_sql("dealer_activity", ["deals", "revenue"])
RATING_CHANNEL_COUNTS_SQL = frequency_sql("dealer_activity", [("rating", "text"), ("channel", "text")], ("Frequency",))
FINANCED_STATE_PERCENTAGES_SQL = frequency_sql(
    "dealer_activity", [("financed", "text"), ("state", "text")], ("Percentage",)
)
ACTIVITY_TOP_VALUES_SQL = """
WITH f AS (""" + frequency_sql("dealer_activity", ACTIVITY_CATEGORICAL) + """),
c AS (SELECT Column_Name, Column_Value, Stats_Value AS freq FROM f WHERE Stats_Type = 'Frequency'),
p AS (SELECT Column_Name, Column_Value, Stats_Value AS pct FROM f WHERE Stats_Type = 'Percentage'),
r AS (SELECT c.*, row_number() OVER (PARTITION BY Column_Name ORDER BY freq DESC, Column_Value ASC NULLS LAST) AS rnk FROM c)
SELECT r.Column_Name, CAST(r.rnk AS INTEGER) AS "rank", r.Column_Value, CAST(r.freq AS BIGINT) AS "Frequency", p.pct AS "Percentage"
FROM r LEFT JOIN p ON r.Column_Name = p.Column_Name AND r.Column_Value IS NOT DISTINCT FROM p.Column_Value
WHERE r.rnk <= 5
"""

SHARED_TABLE_ROLES = {
    "region": (["r_regionkey"], [("r_name", "text")]),
    "nation": (["n_nationkey", "n_regionkey"], [("n_name", "text")]),
    "customer": (["c_custkey", "c_nationkey", "c_acctbal"], [("c_name", "text"), ("c_mktsegment", "text")]),
    "supplier": (["s_suppkey", "s_nationkey", "s_acctbal"], [("s_name", "text")]),
    "part": (["p_partkey", "p_size", "p_retailprice"], [("p_name", "text"), ("p_brand", "text"), ("p_type", "text")]),
    "orders": (["o_orderkey", "o_custkey", "o_totalprice"], ORDERS_CATEGORICAL),
}
DOMAIN_TABLE_ROLES = {
    "dealer_activity": (ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL),
    "dealer_lines": (["line_id", "line_no"], [("file_name", "text"), ("sep", "text"), ("line", "text")]),
    "dealer_scorecards": (SCORECARD_NUMERIC, SCORECARD_CATEGORICAL),
    "dealers": (DEALERS_NUMERIC, DEALERS_CATEGORICAL),
    "profile_requests": (
        ["request_id"],
        [("submitted_at", "timestamptz")]
        + [(c, "text") for c in ("submitted_by", "mode", "dataset_format", "dataset", "dataset_sep", "columns",
                                 "column_file", "save_format", "save_sep", "save_path")],
    ),
}
SHARED_TABLES_PROFILE_SQL = tagged_profile_sql(SHARED_TABLE_ROLES)
DOMAIN_TABLES_PROFILE_SQL = tagged_profile_sql(DOMAIN_TABLE_ROLES)


def overview_sql(table: str, numeric: list[str], categorical: list[tuple[str, str]], order: list[str]) -> str:
    """Per column: role, NULL count, exact distinct values and, for categorical
    columns, the most frequent label (ties to the smallest label)."""
    branches = []
    kinds = dict(categorical)
    for name in order:
        c = f'"{name}"'
        if name in kinds:
            label = _label(name, kinds[name])
            top = (
                f"(SELECT {label} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL "
                f"GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)"
            )
            branches.append(
                f"SELECT '{name}' AS column_name, 'categorical' AS role, "
                f"(SELECT count(*) FROM {table} WHERE {c} IS NULL) AS null_count, "
                f"(SELECT count(DISTINCT {label}) FROM {table}) AS distinct_values, "
                f"(SELECT v FROM {top}) AS top_value, (SELECT n FROM {top}) AS top_count"
            )
        else:
            key = f"CAST({c} AS DOUBLE) + 0.0" if name in numeric else c
            branches.append(
                f"SELECT '{name}' AS column_name, 'numeric' AS role, "
                f"(SELECT count(*) FROM {table} WHERE {c} IS NULL) AS null_count, "
                f"(SELECT count(DISTINCT {key}) FROM {table}) AS distinct_values, "
                f"CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count"
            )
    return "\nUNION ALL\n".join(branches)


ACTIVITY_COLUMN_ORDER = [
    "activity_id", "dealer_code", "state", "channel", "deals", "revenue", "unit_price", "discount_rate",
    "rating", "trade_ins", "financed", "booked_at", "booked_on", "received_at", "note", "tags", "contact",
    "batch_tag",
]
ACTIVITY_OVERVIEW_SQL = overview_sql("dealer_activity", ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL, ACTIVITY_COLUMN_ORDER)


def daily_profile_sql(table: str, day: str, numeric: list[str], categorical: list[tuple[str, str]]) -> str:
    """Profile of each ``day`` group (NULL one group), the day in the first column."""
    d = f'"{day}"'
    branches = []
    for name, kind in categorical:
        if name == day:
            continue
        counts = (
            f"SELECT {d} AS g, {_label(name, kind)} AS v, count(*) AS n, "
            f"sum(count(*)) OVER (PARTITION BY {d}) AS total FROM {table} GROUP BY 1, 2"
        )
        for s, value in (
            ("Frequency", "n::DOUBLE"),
            ("Percentage", "((n * 20000 + total) // (2 * total))::DOUBLE / 100"),
        ):
            branches.append(
                f"SELECT g AS {d}, '{name}' AS Column_Name, v AS Column_Value, '{s}' AS Stats_Type, "
                f"{value} AS Stats_Value FROM ({counts})"
            )
    for name in numeric:
        x = f'CAST("{name}" AS DOUBLE)'
        stats = {
            "count": f"count({x})::DOUBLE",
            "mean": f"avg({x})",
            "stddev": f"stddev_samp({x})",
            "min": f"min({x})",
            "max": f"CASE WHEN bool_or(isnan({x})) THEN 'NaN'::DOUBLE ELSE max({x}) END",
        }
        for s, e in stats.items():
            branches.append(
                f"SELECT {d}, '{name}' AS Column_Name, 'Number' AS Column_Value, '{s}' AS Stats_Type, "
                f"CAST({e} AS DOUBLE) AS Stats_Value FROM {table} GROUP BY {d}"
            )
    return "\nUNION ALL\n".join(branches)


DAILY_ACTIVITY_PROFILES_SQL = daily_profile_sql("dealer_activity", "booked_on", ACTIVITY_NUMERIC, ACTIVITY_CATEGORICAL)

REQUEST_COLUMN_LISTS_SQL = r"""
WITH inline AS (
    SELECT request_id, 'inline' AS source, unnest(string_split(columns, ';')) AS name,
           generate_subscripts(string_split(columns, ';'), 1) AS p
    FROM profile_requests WHERE columns IS NOT NULL
), from_file AS (
    SELECT request_id, 'file' AS source, unnest(string_split(column_file, chr(10))) AS name,
           generate_subscripts(string_split(column_file, chr(10)), 1) AS p
    FROM profile_requests WHERE columns IS NULL AND column_file IS NOT NULL
), names AS (
    SELECT request_id, source, regexp_replace(name, chr(13) || '$', '') AS name, p FROM inline
    UNION ALL
    SELECT request_id, source, regexp_replace(name, chr(13) || '$', '') AS name, p FROM from_file
), firsts AS (
    SELECT request_id, source, name, min(p) AS p FROM names WHERE name <> '' GROUP BY ALL
)
SELECT request_id, source, CAST(row_number() OVER (PARTITION BY request_id ORDER BY p) AS INTEGER) AS position,
       name AS column_name
FROM firsts
"""
