import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.operators import cleaning
from stayflow.plans import incremental_jobs
from stayflow.sources.tables import read_table
from stayflow.streaming import incremental


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def exports(spark, sf0001):
    raw = read_table(spark, sf0001, "admission_lines")
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())[:6]
    lines = raw.filter(F.col("src_file").isin(files)).cache()
    return lines, files, rows_of(cleaning.clean_admissions(lines))


@pytest.mark.parametrize("deal", [
    lambda files: [[f] for f in files[:3]] + [files[3:]],
    lambda files: [files[3:], files[:4]],
    lambda files: [files],
], ids=["oldest first", "newest first, one file twice", "at once"])
def test_merged_files_equal_batch_cleaning(spark, exports, deal):
    lines, files, want = exports
    state = tempfile.mkdtemp(prefix="upsert-")
    assert rows_of(incremental_jobs.apply_exports(spark, lines, state, deal(files))) == want
    assert incremental.apply_export_files(spark, lines, files, state) == []
    assert rows_of(incremental.current_clean(spark, f"{state}/clean_changes")) == want


def test_changes_after_compaction_count(spark, exports):
    lines, files, want = exports
    state = tempfile.mkdtemp(prefix="upsert-")
    log = f"{state}/clean_changes"
    incremental_jobs.apply_exports(spark, lines, state, [files[4:], files[2:4]])
    before = rows_of(incremental.current_clean(spark, log))
    incremental.compact_changes(spark, log)
    assert rows_of(incremental.current_clean(spark, log)) == before
    assert rows_of(incremental_jobs.apply_exports(spark, lines, state, [files[:2]])) == want
    assert incremental.last_seq(spark, log) == 3


def test_a_merge_that_broke_off_is_repeated(spark, exports):
    lines, files, want = exports
    state = tempfile.mkdtemp(prefix="upsert-")
    incremental.apply_export_files(spark, lines, files[3:], state)
    # changes were written, but neither the first lines nor the list of files
    changes = incremental.changes_from_first(incremental.first_line_per_visit(incremental.surviving_lines(lines)), 2)
    changes.write.mode("append").parquet(f"{state}/clean_changes")
    assert rows_of(incremental_jobs.apply_exports(spark, lines, state, [files[:3]])) == want


def test_a_stream_takes_many_small_files_at_once(spark, exports):
    lines, _, want = exports
    base = tempfile.mkdtemp(prefix="stream-")
    lines.repartition(12).write.parquet(f"{base}/landing")
    query = incremental.stream_clean_admissions(spark, f"{base}/landing", f"{base}/state", f"{base}/checkpoint")
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert rows_of(incremental.current_clean(spark, f"{base}/state/clean_changes")) == want
