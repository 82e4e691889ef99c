"""Keeping the clean visit table current as export lines arrive.

A visit's clean row depends only on its first surviving line: the smallest
(exported_at, src_file, src_row) among its lines that pass the status and stay
filters. That minimum does not depend on arrival order, so both the stream and
the upsert of export files keep, per visit, the minimum line seen so far and re-derive
the visit from it whenever it changes; the visit is inserted, replaced or
deleted (a tombstone) accordingly. Any number of files is merged in one pass.

The stored clean table is merge-on-read: an append-only change log of
(no_registrasi, seq, deleted, clean columns). Readers take the latest change
per visit, so an upsert only appends the visits that it changed, and replaying a
batch or a file changes nothing. ``seq`` rises from one merge to the next, whatever
the clock says; a log has one writer at a time. Compaction stores the table as of some ``seq``,
and readers then take only later changes from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions import parse_age
from stayflow.operators import cleaning
from stayflow.sources import store
from stayflow.sources.tables import ADMISSION_LINES, CLEAN_VISITS

# Input of one micro-batch. Every batch goes through all of the stream's state, so their number must not follow that of the files.
BATCH_BYTES = 2**30

LINE_FIELDS = (
    "exported_at", "src_file", "src_row", "rm", "tgl_masuk", "tgl_keluar", "los", "usia_raw", "jenis_kelamin",
    "kode_diagnosis", "diagnosa", "ruang_perawatan", "jenis_perawatan", "cara_datang",
)


def surviving_lines(raw: DataFrame) -> DataFrame:
    """Standardised lines that pass the status and stay filters (per-line rules only)."""
    return cleaning.with_stay(cleaning.standardize_lines(raw).filter(cleaning.approved())).filter(cleaning.stay_in_range())


def first_line_per_visit(lines: DataFrame) -> DataFrame:
    """(no_registrasi, first) where first is the smallest surviving line as a struct."""
    return lines.groupBy("no_registrasi").agg(F.min(F.struct(*[F.col(c) for c in LINE_FIELDS])).alias("first"))


def changes_from_first(first: DataFrame, seq: int) -> DataFrame:
    """Change-log rows: the visit's clean row, or a tombstone when its first line fails later rules."""
    flat = first.select("no_registrasi", "first.*")
    aged = flat.withColumn("age", parse_age("usia_raw", stripped=True))
    deleted = ~(cleaning.has_required() & F.col("age").isNotNull())
    return cleaning.derive_visit(aged, deleted.alias("deleted"), F.lit(seq).cast("long").alias("seq"))


def _compacted_dir(log_dir: str) -> str:
    return f"{log_dir.rstrip('/')}-compacted"


def _latest_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest change of every visit, with the columns of the log."""
    log = spark.read.parquet(log_dir)
    compacted = store.read_latest(spark, _compacted_dir(log_dir))
    upto = compacted.agg(F.max("compacted_to")).first()[0] if compacted is not None else None
    if upto is not None:
        log = log.filter(F.col("seq") > upto).unionByName(compacted.drop("compacted_to"))
    latest = log.groupBy("no_registrasi").agg(F.max_by(F.struct(*[c for c in log.columns if c != "no_registrasi"]), "seq").alias("r"))
    return latest.select("no_registrasi", "r.*")


def current_clean(spark: SparkSession, log_dir: str) -> DataFrame:
    """The clean visit table as of the latest change per visit (tombstones removed)."""
    return _latest_changes(spark, log_dir).filter(~F.col("deleted")).select(*[f.name for f in CLEAN_VISITS.fields])


def compact_changes(spark: SparkSession, log_dir: str) -> None:
    """Store the table as it is now, so that readers need only later changes; the log itself stays."""
    latest = _latest_changes(spark, log_dir).filter(~F.col("deleted"))
    store.write_version(latest.withColumn("compacted_to", F.lit(last_seq(spark, log_dir))), _compacted_dir(log_dir))


def last_seq(spark: SparkSession, log_dir: str) -> int:
    """The number of the last merge into a change log; 0 for a new or empty one."""
    if not store.path_exists(spark, log_dir):
        return 0
    return spark.read.parquet(log_dir).agg(F.max("seq")).first()[0] or 0


# ------------------------------------------------------------------ upsert of export files

def applied_files(spark: SparkSession, state_dir: str) -> set[str]:
    path = f"{state_dir}/applied_files"
    if not store.path_exists(spark, path):
        return set()
    return {r.src_file for r in spark.read.parquet(path).select("src_file").distinct().collect()}


def apply_export_files(spark: SparkSession, raw: DataFrame, files: list[str], state_dir: str) -> list[str]:
    """Merge the lines of export files into the stored clean table in one pass; returns the files not applied before.

    Visits whose first line changed get their new clean row or a tombstone in the change log,
    then the line in the first-line log, whose minimum per visit is the state. The files are
    recorded last, so a merge that broke off is done again in full.
    """
    new = sorted(set(files) - applied_files(spark, state_dir))
    if not new:
        return []
    changed = first_line_per_visit(surviving_lines(raw.filter(F.col("src_file").isin(new))))
    lines_log, changes_log = f"{state_dir}/first_lines", f"{state_dir}/clean_changes"
    if store.path_exists(spark, lines_log):
        known = spark.read.parquet(lines_log).groupBy("no_registrasi").agg(F.min("first").alias("known"))
        changed = changed.join(known, "no_registrasi", "left").filter(F.col("known").isNull() | (F.col("first") < F.col("known"))).drop("known")
    changed = store.stored(changed, "changed-visits")
    changes_from_first(changed, last_seq(spark, changes_log) + 1).write.mode("append").parquet(changes_log)
    changed.write.mode("append").parquet(lines_log)
    spark.createDataFrame([(f,) for f in new], "src_file string").coalesce(1).write.mode("append").parquet(f"{state_dir}/applied_files")
    return new


# ------------------------------------------------------------------ stream

def stream_clean_admissions(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                            max_bytes_per_trigger: int = BATCH_BYTES):
    """Run the cleaning stream over every file now in ``source_dir`` and stop (restartable).

    The state store keeps the first surviving line per visit; each micro-batch
    appends the re-derived rows of the visits whose first line changed.
    """
    lines = (
        spark.readStream.schema(ADMISSION_LINES).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    )
    firsts = first_line_per_visit(surviving_lines(lines))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # batch numbers keep rising over restarts, whatever the clock of the machine that runs the driver
        changes_from_first(batch, seq=batch_id).write.mode("append").parquet(f"{state_dir}/clean_changes")

    query = (
        firsts.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def stream_scores(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, score_fn,
                  schema, max_bytes_per_trigger: int = BATCH_BYTES):
    """Score request files as they land, appending to a Parquet table (exactly once per row)."""
    reqs = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    query = (
        score_fn(reqs).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query

