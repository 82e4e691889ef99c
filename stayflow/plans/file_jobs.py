"""Jobs over whole files: the register's own spreadsheets and bulk-scoring uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators import cleaning, scoring
from stayflow.plans.scoring_jobs import fixed_model, fixed_vocabulary
from stayflow.session import work_dir
from stayflow.sources import store
from stayflow.sources.tables import ADMISSION_LINES, read_table
from stayflow.sources.workbooks import field, read_records

# Names in the register's sheets where they differ from those of the line table.
SHEET_NAMES = {"kode_icd": "kode_ICD", "diagnosa": "Diagnosa"}
RESULT_COLUMNS = ("prediksi", "prob_pendek", "prob_sedang", "prob_panjang", "kategori_tidak_dikenal")


def read_workbook_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every diagnosis line of the register's spreadsheets, with its file and row, as text."""
    lines = read_records(read_table(spark, root, "register_files")).filter("number > 0")
    columns = [f.name for f in ADMISSION_LINES.fields if f.name not in ("src_file", "src_row", "exported_at")]
    values = [field(SHEET_NAMES.get(c, c)).alias(c) for c in columns]
    return lines.select(F.col("file_name").alias("src_file"), (F.col("number") + 1).alias("src_row"), *values).withColumn(
        "no_registrasi", F.col("no_registrasi").try_cast("long"))


def clean_register_files(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning job on the register's spreadsheets: one clean, labelled row per visit, published as a table.

    A visit's first line is the first by file name, then row, so a copied file changes nothing.
    """
    lines = read_workbook_folder(spark, root).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    path = store.write_version(cleaning.clean_admissions(lines), f"{work_dir(spark)}/clean_register_visits")
    return spark.read.parquet(path)


def _csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[",\r\n]'), quoted).otherwise(value), F.lit(""))


def score_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Bulk scoring of uploaded files: every record of the files that have all feature columns.

    One result file per upload is written, with its own columns and the result columns beside them. Files
    that lack a feature column go to the table ``rejected_uploads`` with the missing names.
    """
    base = work_dir(spark)
    records = read_records(read_table(spark, root, "upload_files"))
    records = spark.read.parquet(store.write_version(records, f"{base}/upload_records"))
    missing = F.array_except(F.array(*map(F.lit, config.FEATURES)), F.col("header"))
    rejected = records.filter((F.col("number") == 0) & (F.size(missing) > 0))
    store.write_version(rejected.select("file_name", missing.alias("missing_columns")), f"{base}/rejected_uploads")

    whole = records.filter(F.size(missing) == 0)
    requests = whole.filter("number > 0").withColumns({f: field(f) for f in config.FEATURES})
    scored = scoring.score(requests, fixed_vocabulary(spark, root), fixed_model(spark, root, config.BOOSTING))
    scored = spark.read.parquet(store.write_version(scored, f"{base}/scored_uploads"))

    shown = scoring.export_view(scored.withColumn("request_id", F.lit(0)), "file_name", "number", "header", "record")
    width = F.size("header")
    own = F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at("record", i))
    results = F.array(*[F.col(c).cast("string") for c in RESULT_COLUMNS])
    lines = shown.select("file_name", "number", F.concat(own, results).alias("values")).unionByName(
        whole.filter("number = 0").select("file_name", "number", F.concat("header", F.array(*map(F.lit, RESULT_COLUMNS))).alias("values")))
    text = lines.select("file_name", "number", F.array_join(F.transform("values", _csv_field), ",").alias("value"))
    # all lines of an upload in one partition, header first, so that each gets one file
    ordered = text.repartition("file_name").sortWithinPartitions("file_name", "number").drop("number")
    store.write_version(ordered, f"{base}/upload_results", fmt="text", partition_by=("file_name",))
    return scored.select("file_name", F.col("number").alias("baris"), *[c for c in scoring.SCORED_COLUMNS if c not in ("request_id", "batch_id")])
