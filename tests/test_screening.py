"""Outliers, changes, spellings and screening against plain versions over the same rows."""

import glob
import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from fieldscope.operators.changes import changed_values
from fieldscope.operators.outliers import group_outliers
from fieldscope.operators.spellings import spelling_variants
from fieldscope.plans import warehouse as wh
from fieldscope.plans.screening import screen_into


def usable(value):
    return value is not None and not math.isnan(value)


def plain_outliers(rows, columns):
    """Rows are (id, group, value, ...)."""
    found = []
    for at, name in enumerate(columns, start=2):
        groups = defaultdict(list)
        for r in rows:
            if usable(r[at]):
                groups[r[1]].append((r[at], r[0]))
        for group, own in groups.items():
            own.sort()
            first, third = own[-(-len(own) // 4) - 1][0], own[-(-3 * len(own) // 4) - 1][0]
            if math.isinf(first) or math.isinf(third):
                continue
            reach = (third - first) * (Decimal("1.5") if isinstance(first, Decimal) else 1.5)
            found += [(i, name, group, float(v), float(first - reach), float(third + reach)) for v, i in own if v < first - reach or v > third + reach]
    return found


def test_outliers_equal_sorted_groups(spark):
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        group = rng.choice(["hot"] * 6 + ["a", "", None, "few", "infinite"])
        x = rng.choice([rng.gauss(0, 5), rng.gauss(0, 5), 40.0, -0.0, None, math.nan, math.inf if group == "infinite" else -math.inf if i % 50 == 0 else 1.0])
        rows.append((i, group, x, Decimal(int(rng.lognormvariate(6, 1))) / 100, rng.choice([None, 1, 1, 1, 2, 9])))
    rows.append((3000, "alone", 5.0, None, None))
    df = spark.createDataFrame(rows + rows[:40], "`row id` int, `the group` string, x double, money decimal(12,2), n tinyint")
    columns = ["x", "money", "n"]
    got = group_outliers(df, "row id", "the group", columns)
    assert got.columns == ["row id", "column_name", "the group", "value", "lower_fence", "upper_fence"]
    assert_same_rows([tuple(r) for r in got.collect()], plain_outliers(rows, columns))
    assert group_outliers(df.limit(0), "row id", "the group", columns).collect() == []
    with pytest.raises(ValueError):
        group_outliers(df, "row id", "the group", ["y"])


def test_dealer_outliers_of_a_table(spark):
    folder = data_dir("sf0.01")
    names = list(wh.ACTIVITY_NUMBERS)
    rows = spark.read.parquet(f"{folder}/dealer_activity.parquet").select("activity_id", "dealer_code", *names).distinct().collect()
    got = [tuple(r) for r in wh.dealer_outliers(spark, folder).collect()]
    assert_same_rows(got, plain_outliers(rows, names))
    assert got


def test_changes_lead_from_the_first_to_the_last_submission(spark):
    rng = random.Random(7)
    rows = [
        (i, rng.choice("ab"), rng.choice(["2025-01", "2025/01", "2025-02", None]), datetime(2025, 1, rng.randrange(1, 9)),
         rng.choice([None, math.nan, 0.0, -0.0, 1.5]), rng.choice([None, 2**60, 2**60 + 1]))
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "id int, dealer string, period string, at timestamp, value double, old bigint")
    record = [F.col("dealer"), F.replace(F.col("period"), F.lit("/"), F.lit("-"))]
    got = [tuple(r) for r in changed_values(df, record, "at", "id", ["value", "old"]).collect()]
    expected, last = [], {}
    for i, dealer, period, _, *values in sorted((r for r in rows if r[2]), key=lambda r: (r[3], r[0])):
        key = (dealer, period.replace("/", "-"))
        if key in last:
            for name, a, b in zip(("value", "old"), last[key][1], values):
                if a != b and not (a is not None and b is not None and math.isnan(a) and math.isnan(b)):
                    expected.append((i, name, last[key][0], a if a is None else float(a), b if b is None else float(b)))
        last[key] = (i, values)
    assert_same_rows(got, expected)
    assert changed_values(df.limit(0), record, "at", "id", ["value"]).collect() == []


def test_scorecard_changes_rebuild_the_last_submission(spark):
    folder = data_dir("sf0.01")
    frame = pd.read_parquet(f"{folder}/dealer_scorecards.parquet").dropna(subset="period").sort_values(["submitted_at", "scorecard_id"])
    numbers = [c for c in frame if c[0] in "qk" and c[1:].isdigit()]
    changes = defaultdict(list)
    for row_id, column, previous, old, new in wh.scorecard_changes(spark, folder).collect():
        changes[row_id].append((column, previous, old, new))
    assert changes

    def same(a, b):
        return a == b or (pd.isna(a) and pd.isna(b))

    for _, group in frame.groupby([frame["dealer_code"], frame["period"].str.replace("/", "-")]):
        records = group.to_dict("records")
        state = {c: records[0][c] for c in numbers}
        for before, now in zip(records, records[1:]):
            for column, previous, old, new in changes.pop(now["scorecard_id"], []):
                assert previous == before["scorecard_id"] and same(state[column], old) and column in numbers
                state[column] = new
            assert all(same(state[c], now[c]) for c in numbers)
    assert not changes


SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2003\u2028\u2029\u202f\u205f\u3000"


def plain_variants(values):
    def form(v):
        text = "".join(" " if c in SPACES else c for c in v)
        return unicodedata.normalize("NFC", " ".join(p for p in text.lower().split(" ") if p))

    counts, groups = Counter(v for v in values if v is not None), defaultdict(list)
    for v in counts:
        groups[form(v)].append(v)
    return {
        (v, counts[v], min(own, key=lambda o: (-counts[o], o.encode())), sum(counts[o] for o in own))
        for own in groups.values() if len(own) > 1 for v in own
    }


def test_spellings(spark):
    values = ["Web", "web", "web", " WEB\t", "we b", "we \u2003\u3000\n b", "caf\xe9", "cafe\u0301", "CAF\xc9", "cafe", "", " ", "\xa0", None]
    values += ["b", "B", "\x1cx", "x", "alone", "\u212b", "\xc5", "a\u030a"]
    df = spark.createDataFrame([(v, "same", i) for i, v in enumerate(values)], "`a text` string, constant string, n int")
    got = [tuple(r) for r in spelling_variants(spark, {"t": df, "numbers": spark.range(2)}).collect()]
    assert len(got) == len(set(got)) and {r[:2] for r in got} == {("t", "a text")}
    assert {r[2:] for r in got} == plain_variants(values)
    assert spelling_variants(spark, {"numbers": spark.range(2)}).collect() == []


def test_spelling_variants_of_the_channels(spark):
    folder = data_dir("sf0.01")
    got = wh.domain_spelling_variants(spark, folder).where("table_name = 'dealer_activity' AND column_name = 'channel'").collect()
    channels = [r[0] for r in spark.read.parquet(f"{folder}/dealer_activity.parquet").select("channel").collect()]
    assert got and {tuple(r)[2:] for r in got} == plain_variants(channels)


def plain_screening(rows, texts, numbers):
    """Rows are dicts with ``id`` and ``at``."""
    months, found = defaultdict(list), []
    for r in rows:
        months[r["at"].strftime("%Y-%m")].append(r)
    seen, limits = defaultdict(set), {}
    for turn, month in enumerate(sorted(months)):
        for r in months[month]:
            found += [(r["id"], c, month, "unseen", None) for c in texts if turn and r[c] is not None and r[c] not in seen[c]]
            for c in numbers:
                if c in limits and usable(r[c]):
                    low, high = limits[c]
                    if not low <= r[c] <= high:
                        found.append((r["id"], c, month, "low" if r[c] < low else "high", float(low if r[c] < low else high)))
        for c in texts:
            seen[c] |= {r[c] for r in months[month]}
        for c in numbers:
            own = [r[c] for r in months[month] if usable(r[c])] + list(limits.get(c, ()))
            if own:
                limits[c] = min(own), max(own)
    return found


def test_screening_by_month(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        {"id": i, "at": datetime(2025, 1, 1) + timedelta(hours=rng.randrange(24 * 200)), "month": rng.choice([None, "a", "A", *"bcdefgh"[: i // 60]]),
         "x": rng.choice([rng.gauss(0, 3), None, math.nan, math.inf if i % 90 == 0 else 0.0]), "late": None if i < 390 else i}
        for i in range(400)
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows * 2], "id int, at timestamp, month string, x double, late int")
    root = str(tmp_path / "screened")
    got = screen_into(df, "id", "at", ["month"], ["x", "late"], root)
    assert got.columns == ["id", "column_name", "received_month", "problem", "broken_limit"]
    expected = plain_screening(rows, ["month"], ["x", "late"])
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    flagged = sorted({r[0] for r in expected})
    assert sorted(r["id"] for r in spark.read.parquet(f"{root}/quarantine").collect()) == flagged
    assert sorted(r["id"] for r in spark.read.parquet(f"{root}/accepted").collect()) == sorted(set(range(400)) - set(flagged))
    assert screen_into(df.limit(0), "id", "at", ["month"], [], str(tmp_path / "empty")).collect() == []


def test_screened_activity(spark):
    folder = data_dir("sf0.01")
    texts, numbers = ["dealer_code", "state", "channel"], list(wh.ACTIVITY_NUMBERS)
    stored = spark.read.parquet(f"{folder}/dealer_activity.parquet").select("activity_id", "received_at", *texts, *numbers)
    rows = {r["activity_id"]: {**r.asDict(), "id": r["activity_id"], "at": r["received_at"]} for r in stored.collect()}
    assert_same_rows([tuple(r) for r in wh.screened_activity(spark, folder).collect()], plain_screening(rows.values(), texts, numbers))


def test_parallel_text_report_has_several_files(spark, monkeypatch, tmp_path):
    target = str(tmp_path / "report")
    monkeypatch.setattr(wh, "scratch_path", lambda *_: target)
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in wh.allstats_activity_text_job(spark, folder).collect()]
    assert_same_rows(rows, [tuple(r) for r in wh.activity_profile(spark, folder).collect()])
    sizes = [len(open(f, "rb").read()) for f in glob.glob(f"{target}/part-*")]
    assert sum(size > 0 for size in sizes) > 1
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        wh.allstats_activity_text_job(spark, folder)
