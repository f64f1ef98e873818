"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and works on what the stage before it kept. All
but the last return the columns of ``documents``, whatever else these are called. Ids may be NULL or
repeated: a row is told from others by its id and text together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainlab.llm import decontamination, jobs, sentence_dedup, sentencepiece_codec, simhash, toxicity
from chainlab.session import cut_lineage, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that are toxic with a probability of 0.7 or more."""
    labels = jobs.read(spark, root, "labels").where(~jobs.held_out(F.col("doc_id")))
    return toxicity.remove_toxic(docs, labels, from_score=jobs.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and of repeated rows one."""
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key", words_each=4, distance=4)
    found = groups.groupBy("key").agg(F.count("*").alias("rows"), F.first("component_id").alias("kept"))
    copies = cut_lineage(found.where("key <> kept OR rows > 1").select("key.id", "key.version", F.expr("key = kept").alias("stays")))
    same_row = docs["doc_id"].eqNullSafe(copies["id"]) & (F.xxhash64(docs["text"]) == copies["version"])
    single = docs.join(copies, same_row, "left_anti")
    if copies.where("stays").isEmpty():
        return single
    repeated = docs.join(copies.where("stays"), same_row, "left_semi")
    once = repeated.groupBy(docs["doc_id"], F.xxhash64(docs["text"])).agg(F.first(F.struct("*")).alias("row"))
    return single.union(once.select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents that hold nothing else go."""
    names = [c if c in ("doc_id", "text", "n_chars") else f"column{i}" for i, c in enumerate(docs.columns)]
    cut = sentence_dedup.remove_repeats(docs.toDF(*names))
    left = cut.where((F.col("removed_sentences") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(names).toDF(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also a lightly edited one."""
    return decontamination.remove_leaks(docs, jobs.read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as SentencePiece token ids."""
    return sentencepiece_codec.encode(docs, jobs.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over ``documents``; each result is written to the shared folder and read again."""
    docs = jobs.read(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
