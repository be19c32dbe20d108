"""Preparation of a training corpus from the documents table, stage by stage.

Every stage takes ``(spark, documents, tables_dir)``, works on all documents
that the stage before kept, and returns documents with the same columns; the
last one returns token ids. Missing texts count as texts without a letter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import language_id, line_dedup, mixing, sentencepiece_codec, simhash
from tickscope.llm.jobs import LANGUAGE_WEIGHTS, mixture_levels
from tickscope.llm.tables import stored
from tickscope.session import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language."""
    model = language_id.train(docs)
    return docs.where(language_id.identify("text", model)["lang"] != language_id.UNKNOWN)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are common on their source, and documents of nothing else."""
    counts = max(docs.columns, key=len) + "_lines"  # no column of the documents has this name
    cleaned = line_dedup.drop_boilerplate(docs, counts=counts)
    kept = cleaned.where((F.col(counts)["dropped"] == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages and sources, and leave out some of
    plentiful ones where repeating is not enough, so that languages have their
    target weights."""
    plan = mixing.plan_mixture(docs, "doc_id", mixture_levels(), mixing.word_count("text"), LANGUAGE_WEIGHTS, max_epochs=2)
    mixed = mixing.mix(docs, plan, "doc_id", mixture_levels())
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    model = sentencepiece_codec.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", sentencepiece_codec.encode("text", model).alias("ids"))


STAGES = [
    ("language", identify_language),
    ("lines", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
