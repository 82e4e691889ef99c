"""DuckDB SQL stating what the cleaning and reporting jobs return.

These statements are an independent restatement of the rules, kept beside the
jobs they describe; the tests run them in DuckDB over the same tables and
compare. They are never used to compute results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _cte() -> str:
    return (_SQL_DIR / "clean_visits_cte.sql").read_text()


CLEAN_ADMISSIONS_SQL = "SELECT * FROM clean_visits"

CLEANING_FUNNEL_SQL = """
SELECT step, stage, CASE step WHEN 1 THEN loaded WHEN 2 THEN status WHEN 3 THEN stay_range WHEN 4 THEN dedup
                              WHEN 5 THEN missing ELSE age END AS rows
FROM (VALUES (1, 'loaded'), (2, 'status'), (3, 'stay_range'), (4, 'dedup'), (5, 'missing'), (6, 'age')) s(step, stage)
JOIN (SELECT count(*) AS loaded, count(*) FILTER (status_ok) AS status, count(*) FILTER (stay_ok) AS stay_range,
             count(*) FILTER (kept) AS dedup, count(*) FILTER (missing_ok) AS missing, count(*) FILTER (age_ok) AS age
      FROM lines) c ON true
"""

QUARANTINE_SQL = "SELECT src_file, src_row, no_registrasi, stage FROM lines WHERE stage IS NOT NULL"

MONTHLY_WARD_LOAD_SQL = """
SELECT strftime(tgl_masuk, '%Y-%m') AS periode, ruang_perawatan,
       count(*) FILTER (los_kategori = 0) AS n_pendek, count(*) FILTER (los_kategori = 1) AS n_sedang,
       count(*) FILTER (los_kategori = 2) AS n_panjang
FROM clean_visits GROUP BY ALL
"""

CAPACITY_FOR_MONTH_SQL = """
SELECT '2024-03' AS periode, ruang_perawatan, n_pendek, n_sedang, n_panjang, visits, mean_los, long_stays, long_stays * 10 > visits AS alert
FROM (SELECT ruang_perawatan, count(*) FILTER (los_kategori = 0) AS n_pendek, count(*) FILTER (los_kategori = 1) AS n_sedang,
             count(*) FILTER (los_kategori = 2) AS n_panjang
      FROM clean_visits WHERE strftime(tgl_masuk, '%Y-%m') = '2024-03' GROUP BY 1) w
JOIN (SELECT count(*) AS visits, avg(los) AS mean_los, count(*) FILTER (los_kategori = 2) AS long_stays
      FROM clean_visits WHERE strftime(tgl_masuk, '%Y-%m') = '2024-03') m ON true
"""

DAILY_WARD_CENSUS_SQL = """
SELECT tanggal, ruang_perawatan, count(*) AS patients, count(*) FILTER (tanggal = tgl_masuk::DATE) AS admitted,
       count(*) FILTER (los_kategori = 2) AS long_stays
FROM (SELECT *, (tgl_masuk::DATE + unnest(range(los + 1))::INTEGER)::DATE AS tanggal FROM clean_visits) GROUP BY ALL
"""

PERIOD_KPIS_SQL = """
SELECT strftime(tgl_masuk, '%Y-%m') AS periode, count(*) AS visits, avg(los) AS mean_los,
       count(*) FILTER (los_kategori = 2) AS long_stays,
       count(*) FILTER (los_kategori = 2) * 10 > count(*) AS alert
FROM clean_visits GROUP BY 1
"""

STAY_SUMMARY_SQL = """
SELECT count(*) AS visits, avg(los) AS mean_los, median(los)::DOUBLE AS median_los, min(los) AS min_los,
       max(los) AS max_los, count(*) FILTER (los = (SELECT max(los) FROM clean_visits)) AS n_at_max
FROM clean_visits
"""

TOP_DIAGNOSIS_CODES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, kode_diagnosis) AS rank, kode_diagnosis, n FROM (
  SELECT kode_diagnosis, count(*) AS n FROM clean_visits WHERE kode_diagnosis IS NOT NULL GROUP BY 1
  ORDER BY n DESC, kode_diagnosis LIMIT 10)
"""

CHAPTER_COUNTS_SQL = """
SELECT bab_diagnosis, count(*) AS n, bab_diagnosis = 'P' AS perinatal
FROM clean_visits WHERE bab_diagnosis IS NOT NULL GROUP BY 1
"""

CLASS_DISTRIBUTION_SQL = """
SELECT los_kategori, ['Pendek','Sedang','Panjang'][los_kategori + 1] AS name, count(*) AS n,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM clean_visits GROUP BY 1
"""

_CLEAN_BASED = {
    "clean_admissions": CLEAN_ADMISSIONS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "quarantine_rejected_lines": QUARANTINE_SQL,
    "monthly_ward_load": MONTHLY_WARD_LOAD_SQL,
    "capacity_for_month": CAPACITY_FOR_MONTH_SQL,
    "daily_ward_census": DAILY_WARD_CENSUS_SQL,
    "period_kpis": PERIOD_KPIS_SQL,
    "stay_summary": STAY_SUMMARY_SQL,
    "top_diagnosis_codes": TOP_DIAGNOSIS_CODES_SQL,
    "chapter_counts": CHAPTER_COUNTS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
}


HOLDOUT_SQL = {
    "accuracy_by_model": "SELECT model, rows, correct, correct / rows AS accuracy FROM models",
    "weighted_metrics": "SELECT model, sum(p * act) / max(rows) AS precision_w, sum(r * act) / max(rows) AS recall_w, "
                        "sum(f1 * act) / max(rows) AS f1_w FROM f GROUP BY model",
    "macro_f1": "SELECT model, avg(f1) FILTER (act > 0 OR pred > 0) AS f1_macro, "
                "CAST(count(*) FILTER (act > 0 OR pred > 0) AS INTEGER) AS n_classes FROM f GROUP BY model",
    "per_class_metrics": "SELECT model, cls, ['Pendek','Sedang','Panjang'][cls + 1] AS name, round(p, 4) AS precision, "
                         "round(r, 4) AS recall, round(f1, 4) AS f1, act AS support FROM f",
    "long_stay_recall_alert": "SELECT model, act AS support, round(r, 4) AS recall, round(r, 4) < 0.6 AS alert FROM f WHERE cls = 2",
    "confusion_counts": "SELECT m.model, a.cls AS actual, b.cls AS predicted, "
                        "(SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.actual = a.cls AND h.predicted = b.cls) AS n "
                        "FROM models m, classes a, classes b",
    "confusion_rates": "SELECT m.model, a.cls AS actual, b.cls AS predicted, "
                       "coalesce((SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.actual = a.cls AND h.predicted = b.cls) "
                       "/ nullif((SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.actual = a.cls), 0), 0.0) AS rate "
                       "FROM models m, classes a, classes b",
}


def holdout_sql(name: str) -> str:
    """Full DuckDB statement for a metric over held-out predictions."""
    return (_SQL_DIR / "holdout_metrics.sql").read_text() + HOLDOUT_SQL[name]


def cleaning_sql(name: str) -> str:
    """Full DuckDB statement for a cleaning-based job."""
    return _cte() + _CLEAN_BASED[name]


def cleaning_sql_names() -> tuple[str, ...]:
    return tuple(_CLEAN_BASED)
