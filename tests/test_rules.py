"""Column rules and jobs without a SQL statement, checked against brute-force Python."""

import math

import pytest
from pyspark.sql import functions as F

from engagekit.functions import columns as C
from engagekit.operators import engagement as eng
from engagekit.plans import houses, snapshots, trials
from tests.support import duck


def java_double_text(v: float) -> str:
    """Shortest round-trip digits, plain for 1e-3 <= |v| < 1e7, otherwise d.dddE±n."""
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    r = repr(v)
    mant, _, exp = r.partition("e")
    digits = mant.replace("-", "").replace(".", "")
    point = (mant.replace("-", "").find(".") if "." in mant else len(mant.replace("-", ""))) + int(exp or 0)
    digits = digits.lstrip("0")
    lead_zeros = len(mant.replace("-", "").replace(".", "")) - len(digits)
    point -= lead_zeros
    digits = digits.rstrip("0") or "0"
    sign = "-" if v < 0 else ""
    if 1e-3 <= abs(v) < 1e7:
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{point - 1}"


def test_java_double_text_examples():
    assert java_double_text(1.0) == "1.0"
    assert java_double_text(2.5) == "2.5"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(1e-4) == "1.0E-4"
    assert java_double_text(0.0125) == "0.0125"
    assert java_double_text(7e-05) == "7.0E-5"


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_ltv_label_series_matches_brute_force(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    days = [f"ltv_ad_d{k}" for k in range(31)]
    src = duck(base).sql(f"SELECT user_pseudo_id, {', '.join(days)} FROM ltv_snapshots").fetchall()
    expected = []
    for row in src:
        vals = list(row[1:])
        text = None if any(v is None for v in vals) else "".join(java_double_text(v) for v in vals)
        expected.append((row[0], text, vals))
    got = [(r.user_pseudo_id, r.labels, list(r.label_values))
           for r in snapshots.ltv_label_series(spark, base).collect()]
    key = lambda t: (t[0], t[1] or "", str(t[2]))
    assert sorted(got, key=key) == sorted(expected, key=key)


def _check_quantile(values, q, v):
    n = len(values)
    assert v in values
    assert sum(x <= v for x in values) >= (q - 0.01) * n
    assert sum(x < v for x in values) <= (q + 0.01) * n


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_price_quantiles_within_rank_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    rows = duck(base).sql("SELECT zipcode, price FROM house_listings WHERE price IS NOT NULL").fetchall()
    by_zip = {}
    for z, p in rows:
        by_zip.setdefault(z, []).append(p)
    got = houses.price_quantiles_approx(spark, base).collect()
    assert {r.zipcode for r in got} == set(by_zip)
    for r in got:
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            _check_quantile(by_zip[r.zipcode], q, v)


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_watch_time_quantiles_within_rank_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    groups = duck(base).sql(trials.COUNTRY_GROUPS_SQL.replace(
        "SELECT trial_id, country,", "SELECT seconds_watched,")).fetchall()
    by_group = {}
    for s, g in groups:
        if s >= 0:
            by_group.setdefault(g, []).append(s)
    got = trials.watch_time_quantiles_approx(spark, base).collect()
    assert {r.country_group for r in got} == set(by_group)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_quantile(by_group[r.country_group], q, v)


def test_small_course_case(spark):
    # Made up: user 1 sees all of course 7 and one of the five chapters of course 8, user 2
    # half of course 7 and, twice, two chapters of course 8. 10 + 2 points and 0 + 2 points.
    views = spark.createDataFrame(
        [(1, 501), (1, 502), (1, 611), (2, 502), (2, 612), (2, 612), (2, 615)],
        "user_id long, chapter_id long")
    chapters = spark.createDataFrame(
        [(501, 7), (502, 7), (611, 8), (612, 8), (613, 8), (614, 8), (615, 8), (700, 9)],
        "chapter_id long, course_id long")
    scores = eng.score_courses(eng.user_course_progress(views, chapters))
    assert {r.course_id: r.score for r in scores.collect()} == {7: 12, 8: 2}


def test_point_bounds_are_strict(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.9,), (0.91,), (0.26,), (None,)], "f double")
    got = [r[0] for r in df.select(C.completion_points("f")).collect()]
    assert got == [0, 2, 4, 10, 2, 0]


def test_column_rules(spark):
    # Made-up codes, countries and values covering the edge cases of each rule.
    df = spark.createDataFrame(
        [("D3", "GB", 3.0, 1), ("D07", "UNKNOWN", 0.5, 0), ("3", "EL", 0.0, None), ("D", "GR", -1.0, 3),
         ("d3", "gb", None, 2), (None, None, float("nan"), None),
         ("3d", None, None, None), ("D3f", None, None, None), ("DNaN", None, None, None), ("DInfinity", None, None, None),
         (" 3 ", None, None, None)],
        "code string, country string, x double, n int")
    rows = df.select(C.parse_period_code("code", "D").alias("p"), C.group_country("country").alias("g"),
                     C.label_above("x").alias("a"), C.label_at_least("x").alias("b"),
                     C.null_to_zero("x").alias("z"), C.ratio("n", F.lit(0)).alias("r")).collect()
    assert [r.p for r in rows] == [3.0, 7.0, 3.0, None, None, None, None, None, None, None, 3.0]
    assert [r.g for r in rows] == ["GB", "UNKNOWN", "EUROPE"] + ["OTHER"] * 8
    assert [r.a for r in rows][:5] == [1, 1, 0, 0, 0]
    assert [r.b for r in rows][:5] == [1, 0, 0, 0, 0]
    assert [r.z for r in rows][:5] == [3.0, 0.5, 0.0, -1.0, 0.0] and math.isnan(rows[5].z)
    assert all(r.r is None for r in rows)


def test_utc_timestamp_literals(spark):
    from engagekit.operators.history import utc_timestamp
    row = spark.range(1).select(
        F.unix_micros(utc_timestamp("2024-07-01T00:00:00")).alias("a"),
        F.unix_micros(utc_timestamp("2024-07-01T02:00:00+02:00")).alias("b"),
        F.unix_micros(utc_timestamp("1969-12-31T23:59:59.500000")).alias("c")).first()
    assert row.a == row.b == 1_719_792_000_000_000
    assert row.c == -500_000
