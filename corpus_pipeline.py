"""Training-corpus pipeline over the documents table.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps, with the columns of documents; the last one packs what is left into
training sequences.  The result of each stage is written before the next one
reads it, so a lost executor costs no more than the current stage.

Documents without a doc_id, and all rows of a repeated one, are kept or
dropped by what their texts are where a stage can tell, and are kept otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm.decontamination import benchmark_passages
from chainsift.llm.exact_dedup import equal_texts
from chainsift.llm.jaccard_join import similar_groups
from chainsift.llm.quality import good_documents
from chainsift.llm.queries import GOOD_SCORE, pack_documents, quality_model
from chainsift.session import apply_conf, fresh_folder
from chainsift.sources.tables import read_table


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    return documents.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(documents, quality_model(spark, folder), GOOD_SCORE)


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return _without(documents, equal_texts(documents).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by similar texts, keep the one with the smallest doc_id."""
    return _without(documents, similar_groups(documents).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return _without(documents, benchmark_passages(documents, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return pack_documents(documents)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    apply_conf(spark)
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = fresh_folder(spark, name)
        stage(spark, documents, folder).write.parquet(out)
        documents = spark.read.parquet(out)
    return documents
