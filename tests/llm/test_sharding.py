import zlib

from pyspark.sql import functions as F

from stayflow.llm.sharding import assign_shards, in_shards, shard_documents
from stayflow.llm.source_mixing import mix_sources


def test_counts_differ_by_one_at_most_and_slots_have_no_gaps(spark, sf001):
    rows = shard_documents(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_new_shard_moves_few_rows_when_loads_have_room(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = assign_shards(docs, F.col("doc_id"), 10, load_factor=1.3).select("doc_id", F.col("shard").alias("old"))
    both = assign_shards(docs, F.col("doc_id"), 11, load_factor=1.3).join(before, "doc_id")
    assert both.groupBy("shard").count().agg(F.max("count")).first()[0] <= 1.3 * 20_000 / 11 + 1
    assert both.where("shard <> old").count() < 0.25 * 20_000


def test_null_and_repeated_keys_clashing_names_and_empty_tables(make_docs):
    docs = make_docs(["a"] * 5).selectExpr("if(doc_id < 2, null, 1L) as doc_id", "text", "'old' as shard", "1 as cell", "2 as ring_cell")
    rows = assign_shards(docs, F.col("doc_id"), 5).collect()
    assert sorted(r.shard for r in rows) == list(range(5)) and {r.ring_cell for r in rows} == {2}
    assert assign_shards(make_docs([]), F.col("doc_id")).count() == 0


def test_shards_keep_the_mixed_order(make_docs):
    docs = make_docs([(f"t{i}", "en", "big" if i % 5 else "small") for i in range(12_000)])
    place = {r.doc_id: (r.mix_slot, r.mix_place) for r in mix_sources(docs).collect()}
    ring = {r.doc_id: r.shard for r in assign_shards(docs, F.col("doc_id")).collect()}
    shards = {}
    for r in in_shards(docs.sparkSession, docs.withColumn("slot", F.lit("old")), "").collect():
        assert r.shard == ring[r.doc_id]
        shards.setdefault(r.shard, {})[r.slot] = place[r.doc_id]
    assert sum(map(len, shards.values())) == 12_000
    for slots in shards.values():
        assert sorted(slots) == list(range(len(slots)))
        assert [slots[i] for i in range(len(slots))] == sorted(slots.values())


def test_repeated_ids_get_slots_without_gaps(make_docs):
    docs = make_docs([("t", "en", f"s{i % 3}") for i in range(3000)]).selectExpr("doc_id % 7 as doc_id", "text", "source")
    rows = in_shards(docs.sparkSession, docs, "").collect()
    assert len({(r.shard, r.slot) for r in rows}) == 3000 and max(r.slot for r in rows) == 124
    assert in_shards(docs.sparkSession, docs.limit(0), "").count() == 0
