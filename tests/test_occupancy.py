import datetime

import pytest
from pyspark.sql import functions as F

from stayflow.operators import occupancy, reports
from stayflow.plans import capacity, cleaning_jobs, evaluation, explain_jobs


def test_census_adds_up(spark, sf001):
    clean = cleaning_jobs.clean_visits(spark, sf001)
    n, days = clean.agg(F.count(F.lit(1)), F.sum(F.col("los") + 1)).first()
    census = capacity.daily_ward_census(spark, sf001)
    assert census.agg(F.sum("admitted"), F.sum("patients")).first() == (n, days)


def test_capacity_of_the_latest_month_and_of_none(spark, sf001):
    clean = cleaning_jobs.clean_visits(spark, sf001)
    latest = {r.ruang_perawatan: r.n_panjang for r in reports.latest_month_ward_load(clean).collect()}
    rows = reports.capacity_of_month(clean).collect()
    assert {r.ruang_perawatan: r.n_panjang for r in rows} == latest and {r.long_stays for r in rows} == {sum(latest.values())}
    assert reports.capacity_of_month(clean, "1999-01").count() == 0


def months(load):
    return sorted(map(tuple, occupancy.forecast_ward_load(load).collect()))


def test_forecast_beats_repeating_the_month_before(spark, sf001):
    load = capacity.monthly_ward_load(spark, sf001).cache()
    rows = months(load)
    wards, periods = {r[1] for r in rows}, sorted({r[0] for r in rows})
    assert len(periods) == 15 and len(rows) == 15 * 3 * len(wards)
    assert all(p >= 0 for *_, p in rows) and {a is None for m, *_, a, _ in rows if m > periods[11]} == {True}
    counts = {(r.periode, r.ruang_perawatan, c): r[2 + c] for r in load.collect() for c in range(3)}
    known = sorted({k[0] for k in counts})
    before = dict(zip(known[1:], known, strict=False))
    tested = [r for r in rows if r[3] is not None]
    assert all(a == counts.get((m, w, c), 0) for m, w, c, a, _ in tested)
    assert sum((p - a) ** 2 for *_, a, p in tested) < sum((counts.get((before[m], w, c), 0) - a) ** 2 for m, w, c, a, _ in tested)


def test_later_months_leave_earlier_predictions_alone(spark, sf001):
    load = capacity.monthly_ward_load(spark, sf001).cache()
    changed_from = "2025-06"
    changed = load.withColumn("n_pendek", F.when(F.col("periode") >= changed_from, F.col("n_pendek") * 7 + 1).otherwise(F.col("n_pendek")))
    old, new = ({r[:3]: r[4] for r in months(x) if r[0] <= changed_from} for x in (load, changed))
    assert old == new and len(old) > 100


def test_forecast_of_a_short_history(spark):
    load = spark.createDataFrame([("2024-12", "A", 4, 0, 0), ("2025-02", "A", 1, 1, 0)], "periode string, ruang_perawatan string, n_pendek long, n_sedang long, n_panjang long")
    found = {r[:3]: r[3:] for r in months(load)}
    assert len(found) == 45 and found["2025-01", "A", 0] == (0, 4.0) and found["2025-05", "A", 0] == (None, 5 / 3)
    assert found["2024-12", "A", 0] == (4, 0.0) and found["2024-03", "A", 2] == (0, 0.0)
    assert months(load.limit(0)) == []


def test_census_of_odd_rows(spark):
    day = datetime.datetime(2024, 2, 28, 23, 59)
    clean = spark.createDataFrame([(day, 2, 0, None), (day, 0, 2, None), (day, 0, 0, "A")], "tgl_masuk timestamp_ntz, los int, los_kategori int, ruang_perawatan string")
    first = day.date()
    assert set(map(tuple, occupancy.daily_ward_census(clean).collect())) == {
        (first, None, 2, 2, 1), (first + datetime.timedelta(1), None, 1, 0, 0), (first + datetime.timedelta(2), None, 1, 0, 0), (first, "A", 1, 1, 0)}
    assert occupancy.daily_ward_census(clean.limit(0)).count() == 0


def test_reports_come_back_as_written(spark, sf0001):
    rows = {tuple(r)[:4]: r.value for r in evaluation.evaluation_reports(spark, sf0001).collect()}
    assert len(rows) == 66
    for r in evaluation.evaluate_models(spark, sf0001).collect():
        assert rows["metrik", r.model, "Semua", "accuracy"] == r.accuracy
        assert rows["metrik", r.model, "Semua", "f1_macro"] == pytest.approx(r.f1_macro, abs=5e-5)
    for r in evaluation.per_class_metrics(spark, sf0001).collect():
        assert [rows["metrik", r.model, r.name, i] for i in ("precision", "recall", "f1", "support")] == [r.precision, r.recall, r.f1, r.support]
    names = ("Pendek", "Sedang", "Panjang")
    for r in evaluation.confusion_counts(spark, sf0001).collect():
        assert rows["cm", r.model, names[r.actual], names[r.predicted]] == r.n
    for r in explain_jobs.global_importance(spark, sf0001).collect():
        assert rows["shap", r.model, "Semua", r.feature] == pytest.approx(r.importance, abs=1e-5)
    assert evaluation.load_reports(spark, sf0001).count() == 66
