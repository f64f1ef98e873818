"""Jobs of the corpus operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainlab.llm import decontamination, html_text, license_scan, packing, sentence_dedup, sentencepiece_codec, simhash, toxicity as tox, url_filter

TOXIC_FROM = 0.7

#: Sections of sites that editors have decided on.
URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never learnt from; a NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted, and its toxic segments."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = tox.score_toxicity(read(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "segments")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near-duplicates within four bits."""
    found = simhash.near_duplicates(read(spark, root, "documents"), words_each=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages cut that stand earlier in the corpus, and how much was cut."""
    documents = read(spark, root, "documents")
    cut = sentence_dedup.remove_repeats(documents.select("doc_id", "text"))
    return cut.select("doc_id", "text", "removed_words", "removed_sentences")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, verbatim or lightly edited, with the item and its edits."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license mentions: their number, first and last place, and labels."""
    return license_scan.scan_licenses(read(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece token ids. The model is by default the 32,000-piece one in the folder TOKENIZER_DIR names."""
    return sentencepiece_codec.encode(read(spark, root, "documents"), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the editors' rules, else by the words of its host and path."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of up to 1024 tokens, with a checksum of its ids.

    The tokenizer is by default the 50,000-word byte-level one in the folder TOKENIZER_DIR names; id 2 ends a document.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    pieces = packing.encode_pieces(read(spark, root, "documents"), definition, end_id=2, capacity=1024)
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
