"""Fixed vocabulary and defaults of the admissions domain.

The values here must stay as they are: they are the register's own Indonesian
labels and the thresholds the length-of-stay rules are defined by.
"""

from __future__ import annotations

# Seven model features in model order: age in years, then six categories.
AGE_FEATURE = "usia"
CATEGORY_FEATURES = (
    "jenis_kelamin",
    "bab_diagnosis",
    "ruang_perawatan",
    "jenis_perawatan",
    "cara_datang",
    "hari_masuk",
)
FEATURES = (AGE_FEATURE,) + CATEGORY_FEATURES
LABEL = "los_kategori"
VISIT_KEY = "no_registrasi"
PATIENT_KEY = "rm"

# Stay classes: 0 short (<= 2 days), 1 medium (3-5 days), 2 long (> 5 days).
CLASSES = (0, 1, 2)
CLASS_UPPER_BOUNDS = (2, 5)
CLASS_SHORT_NAMES = ("Pendek", "Sedang", "Panjang")
CLASS_LONG_NAMES = ("Pendek (≤ 2 hari)", "Sedang (3-5 hari)", "Panjang (> 5 hari)")
LONG_CLASS = 2

# Indonesian weekday names, Monday first.
WEEKDAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# Indonesian month names, January first.
MONTH_NAMES = (
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
)

# Discharge status text that marks a medically approved discharge (matched
# anywhere in the status, any case).
APPROVED_STATUS = "atas persetujuan medis"

# Stays kept by the cleaning job, in whole days, both bounds inclusive.
STAY_MIN_DAYS = 0
STAY_MAX_DAYS = 19

# Raw column renames applied by the standardisation step.
RAW_RENAMES = {
    "tglmasuk": "tgl_masuk",
    "tglkeluar": "tgl_keluar",
    "usia": "usia_raw",
    "kode_icd": "kode_diagnosis",
    "ruang": "ruang_perawatan",
}

# Columns that must be present on the kept line of a visit.
REQUIRED_CATEGORIES = ("ruang_perawatan", "jenis_perawatan", "cara_datang")

# Ages below this many years make a prediction less reliable (newborns).
NEONATE_BELOW_YEARS = 0.1

# Perinatal diagnosis chapter.
PERINATAL_CHAPTER = "P"

# Long-stay recall the use case needs.
LONG_RECALL_MINIMUM = 0.6

# Share of long stays in a month above which the capacity page alerts.
LONG_SHARE_ALERT = 0.1

# Oversampling of the long class: target = floor(count * factor).
OVERSAMPLE_FACTOR = 2.5
NEIGHBORS = 5

# Folds for grouped, stratified splitting.
N_FOLDS = 5
SEED = 42

# A category value that was null when the vocabulary was fitted.
NULL_CATEGORY_TEXT = "nan"
UNSEEN_CODE = -1

# Model names as stored in node tables and reports; boosting wins ties.
BOOSTING = "boosting"
FOREST = "forest"
MODEL_PRIORITY = (BOOSTING, FOREST)

# Hyper-parameter grids searched by the training job.
BOOSTING_GRID = {
    "rounds": (100, 200),
    "max_depth": (3, 5),
    "learning_rate": (0.05, 0.1),
}
FOREST_GRID = {
    "trees": (100, 200),
    "max_depth": (None, 10),
    "min_split": (2, 5),
}
