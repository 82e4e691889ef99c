import pytest
from pyspark.sql import functions as F

from stayflow.plans import capacity, cleaning_jobs, oracles
from tests.helpers import assert_same_rows, duck

JOBS = {
    "clean_admissions": cleaning_jobs.clean_admissions,
    "cleaning_funnel": cleaning_jobs.cleaning_funnel,
    "quarantine_rejected_lines": cleaning_jobs.quarantine_rejected_lines,
    "monthly_ward_load": capacity.monthly_ward_load,
    "capacity_for_month": capacity.capacity_for_month,
    "daily_ward_census": capacity.daily_ward_census,
    "period_kpis": capacity.period_kpis,
    "stay_summary": capacity.stay_summary,
    "top_diagnosis_codes": capacity.top_diagnosis_codes,
    "chapter_counts": capacity.chapter_counts,
    "class_distribution": capacity.class_distribution,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    got = JOBS[name](spark, root).collect()
    want = duck(root, oracles.cleaning_sql(name))
    assert_same_rows(got, want, label=name)


def test_funnel_never_increases_and_ends_at_clean_count(spark, sf001):
    rows = sorted(cleaning_jobs.cleaning_funnel(spark, sf001).collect())
    counts = [r.rows for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == cleaning_jobs.clean_visits(spark, sf001).count()


def test_quarantine_plus_clean_equals_input(spark, sf001):
    rejected = cleaning_jobs.quarantine_rejected_lines(spark, sf001).count()
    clean = cleaning_jobs.clean_visits(spark, sf001).count()
    assert rejected + clean == cleaning_jobs.raw_lines(spark, sf001).count()


def test_one_row_per_visit(spark, sf001):
    clean = cleaning_jobs.clean_visits(spark, sf001)
    assert clean.count() == clean.select("no_registrasi").distinct().count()
    assert clean.filter(F.col("los").isNull() | ~F.col("los").between(0, 19)).count() == 0
