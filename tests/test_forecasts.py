"""Revenue forecasts and the readable rules of the conversion tree."""

import math

import pytest
from pyspark.sql import functions as F

from engagekit.plans import forecasts, models
from engagekit.sources.tables import load_table
from tests.conftest import DATA_DIR
from tests.support import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_forecast_laws(spark, folder):
    base = f"{DATA_DIR}/{folder}"
    got = forecasts.ltv_forecast(spark, base).collect()
    whole = " AND ".join(f"isfinite(ltv_ad_d{k})" for k in range(7))
    expected = duck(base).sql(f"""SELECT user_pseudo_id, app_id, install_date, CASE WHEN isfinite(ltv_ad_d30) THEN ltv_ad_d30 END
                                  FROM (SELECT DISTINCT * FROM ltv_snapshots) WHERE {whole}""").fetchall()
    key = lambda r: (str(r[0]), str(r[1]), str(r[2]), r[3] is None, r[3] or 0)
    assert sorted(((r.user_pseudo_id, r.app_id, r.install_date, r.actual) for r in got), key=key) == sorted(expected, key=key)
    assert all(math.isfinite(r.prediction) and (r.split == "forecast") == (r.actual is None) for r in got)
    sides = {}
    for r in got:
        if r.actual is not None:
            sides.setdefault(r.user_pseudo_id, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    train, holdout = ([r for r in got if r.split == s] for s in ("train", "holdout"))
    if len(holdout) >= 100:
        mean = sum(r.actual for r in train) / len(train)
        error = sum((r.actual - r.prediction) ** 2 for r in holdout)
        assert error < 0.6 * sum((r.actual - mean) ** 2 for r in holdout)
        report = {r.split: r for r in forecasts.ltv_forecast_quality(spark, base).collect()}
        assert report["holdout"].rows == len(holdout) and report["holdout"].r2 > 0.4
        assert report["holdout"].rmse == pytest.approx(math.sqrt(error / len(holdout)))


def test_later_revenue_and_repeated_rows_change_no_forecast(spark, odd, tmp_path):
    rows = load_table(spark, odd, "ltv_snapshots")
    before = forecasts.first_week_rows(rows)
    later = {c: F.lit(1e6) for c in rows.columns if c.startswith("ltv_") and int(c.rsplit("_d", 1)[1]) > 6 and c != "ltv_ad_d30"}
    changed = forecasts.first_week_rows(rows.distinct().withColumns(later).union(rows.distinct().withColumns(later).limit(5)))
    assert before.distinct().exceptAll(changed.distinct()).isEmpty()
    assert forecasts.first_week_rows(rows.union(rows)).count() == before.count()


def test_without_train_rows_revenue_stays(spark, odd, tmp_path):
    rows = load_table(spark, odd, "ltv_snapshots").withColumn("ltv_ad_d30", F.lit(None).cast("double"))
    rows.write.parquet(f"{tmp_path}/ltv_snapshots.parquet")
    got = forecasts.ltv_forecast(spark, str(tmp_path)).collect()
    assert got and all(r.split == "forecast" and math.isfinite(r.prediction) for r in got)


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_every_trial_meets_one_rule(spark, request, base_name, capfd):
    base = request.getfixturevalue(base_name)
    rules = models.conversion_tree_rules(spark, base).collect()
    assert "0 = " in capfd.readouterr().err
    trials = models._trials_labelled(spark, base).select("country_group", *models.CONVERSION_NUMBERS, "label").collect()
    assert 1 <= len(rules) <= 8 and sorted(r.leaf for r in rules) == list(range(1, len(rules) + 1))
    counts, right = {r.leaf: [0, 0] for r in rules}, 0
    for t in trials:
        met = [r for r in rules if t.country_group in r.country_groups and all(
            (r[f"{c}_above"] is None or t[c] > r[f"{c}_above"]) and (r[f"{c}_to"] is None or t[c] <= r[f"{c}_to"])
            for c in models.CONVERSION_NUMBERS)]
        assert len(met) == 1
        counts[met[0].leaf][0] += 1
        counts[met[0].leaf][1] += int(t.label)
        right += met[0].prediction == t.label
    assert counts == {r.leaf: [r.trials, r.converted] for r in rules}
    converted = sum(t.label for t in trials)
    assert right / len(trials) >= max(converted, len(trials) - converted) / len(trials) - 0.01
    present = {t.country_group for t in trials}
    assert all(set(r.country_groups) <= present and len(set(r.country_groups)) == len(r.country_groups) for r in rules)
