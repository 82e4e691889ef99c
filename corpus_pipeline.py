"""Corpus preparation from raw documents to shards.

Toxic documents go first. Of near duplicates one stays, documents that hold benchmark items go, and
the rest is put in an order that mixes the sources to target weights and dealt to shards. The
result of every stage is stored and is what the next one starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.llm.common import read_table, stored
from stayflow.llm.decontamination import without_leaks
from stayflow.llm.minhash_dedup import without_near_duplicates
from stayflow.llm.sharding import in_shards
from stayflow.llm.source_mixing import in_mixed_order
from stayflow.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("mixing", in_mixed_order),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
