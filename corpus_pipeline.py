"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read again as the next one's ``docs``.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import leaked_items
from tessera.llm.jaccard_join import similar_documents
from tessera.llm.language import identify_language, train_dictionaries
from tessera.llm.packing import pack, token_pieces
from tessera.llm.personal_data import find_personal_data, redact
from tessera.llm.tokens import read_vocabulary
from tessera.runtime import cut_lineage, fresh_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and correct the others' ``lang``."""
    found = identify_language(docs, train_dictionaries(docs), prefix="_found_")
    return found.where("_found_accepted").withColumn("lang", F.col("_found_lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one
    of each row that was delivered twice.

    Documents are told apart by a hash of id and text, so those that share an id or
    have none are judged by their texts.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents(keyed, doc_id="_key").select(F.col("doc_id").alias("_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_key"))
    first = (
        keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id")
        .agg(F.min_by("_key", order).alias("_key")).select("_key")
    )
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the kind of personal data in its place."""
    return redact(find_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences.

    Every piece carries its ``ids``.  They are left out while places are sought,
    which would copy them several times.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = cut_lineage(token_pieces(docs, vocabulary, with_ids=True).withColumn("piece", F.monotonically_increasing_id()))
    return pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written under the shared folder."""
    out = fresh_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
