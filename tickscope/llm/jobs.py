"""Jobs over the stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import byte_bpe, exact_dedup, language_id, line_dedup, mixing, quality, search, sentencepiece_codec, simhash, token_files, toxicity
from tickscope.llm.filters import key_filter, passes
from tickscope.session import run_folder, table_path

END_OF_TEXT = 2  # id written after every document in token files
LANGUAGE_WEIGHTS = {"lang": {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}}
CRAWLED = "src0"  # the source that holds the bulk crawl; all others are curated


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels grow with the corpus, so the join is a shuffle at every size."""
    return documents.select("doc_id", "text").join(labels.hint("merge"), "doc_id")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them again; digests
    of both show that stored ids stand for the original text."""
    model = sentencepiece_codec.PieceModel.load(_tokenizer_file("piece_bpe_32k.model"))
    return sentencepiece_codec.digests(_table(spark, tables_dir, "documents"), model)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    model = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like every hundredth document, by BM25 over whole texts."""
    documents = _table(spark, tables_dir, "documents")
    return search.search(documents, documents.where("doc_id % 100 = 0"))


def mixture_levels() -> dict[str, Column]:
    domain = F.when(F.col("source") == CRAWLED, "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training run reads each document so that languages have their
    target weights and small sources more than their share."""
    documents = _table(spark, tables_dir, "documents")
    plan = mixing.plan_mixture(documents, "doc_id", mixture_levels(), mixing.word_count("text"), LANGUAGE_WEIGHTS)
    mixed = mixing.mix(documents, plan, "doc_id", mixture_levels())
    return mixed.select("row.doc_id", "row.lang", "row.source", "copies", "leaf.budget", "leaf.tokens")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    key = F.xxhash64("doc_id")
    few = documents.where(_fold(5) != 0).where(passes(key_filter(labels.select(key.alias("key"))), key))
    model = toxicity.train(_labelled(few, labels))
    scored = toxicity.with_toxicity(documents.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    model = quality.train(_labelled(documents.where(_fold(3) != 1), labels))
    scored = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    manifest = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), lambda text: byte_bpe.encode_array(definition, text), END_OF_TEXT, run_folder(spark, "token-files")
    )
    return token_files.read_documents(manifest)


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that are common on their source."""
    return line_dedup.drop_boilerplate(_table(spark, tables_dir, "documents"))
