"""Corpus jobs over a folder of tables: each applies one operator of this
package, with its production parameters, to the whole table it is meant for.

Every job takes (spark, folder) and returns a DataFrame.  Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm.decontamination import benchmark_passages
from chainsift.llm.exact_dedup import equal_texts
from chainsift.llm.html_text import extract_main_text
from chainsift.llm.jaccard_join import similar_groups
from chainsift.llm.language_id import identify_languages, language_dictionaries
from chainsift.llm.packing import pack, tokenize
from chainsift.llm.quality import score_quality, train_quality
from chainsift.llm.repeats import without_repeats
from chainsift.llm.resampling import resample
from chainsift.llm.sanitise import PATTERNS, find_personal_data
from chainsift.llm.sharding import shard_records
from chainsift.llm.token_counts import count_tokens
from chainsift.session import apply_conf
from chainsift.sources.tables import read_table

#: Score from which a text counts as good.
GOOD_SCORE = 0.3
TOKEN_LIMIT = 512
SHARDS = 24


def tokenizer_text(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents; from now on the session frees the disk that a step's
    shuffles took as soon as its result is written."""
    apply_conf(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return read_table(spark, folder, "documents")


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return benchmark_passages(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def quality_model(spark: SparkSession, folder: str):
    """Weights learnt from the labelled documents outside the held-out fold."""
    return train_quality(_documents(spark, folder), read_table(spark, folder, "labels").where(~_fold(5, 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it is good enough."""
    scores = score_quality(_documents(spark, folder), quality_model(spark, folder))
    return scores.select("doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a
    digest of the text without them."""
    return without_repeats(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into training sequences."""
    return pack_documents(_documents(spark, folder))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = tokenize(documents, tokenizer_text("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    apply_conf(spark)
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word sequences."""
    return similar_groups(_documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and whether it is over the limit."""
    counts = count_tokens(_documents(spark, folder), tokenizer_text("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt outside the held-out fold."""
    documents = _documents(spark, folder)
    found = identify_languages(documents, language_dictionaries(documents.where(~_fold(3, 1))))
    return found.select("doc_id", _fold(3, 1).alias("held_out"), "lang_pred", "score", "reliable")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in each document."""
    found = find_personal_data(_documents(spark, folder))

    def places_of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    def places(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(places_of, kinds)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(places(*PATTERNS), 256).alias("base_sha256"), places(*PATTERNS, "term").alias("spans"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the last one of each stays."""
    return equal_texts(_documents(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document by its id, its place there, and the shard it
    would have if there were one more."""
    placed = shard_records(_documents(spark, folder), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the texts of the benchmark."""
    return resample(_documents(spark, folder), read_table(spark, folder, "benchmark"))
