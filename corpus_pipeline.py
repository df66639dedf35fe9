"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept, and every stage but
the last returns them with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.exact_dedup import mark_duplicates
from loomkit.llm.language import UNKNOWN, identify_languages
from loomkit.llm.packing import pack_texts
from loomkit.llm.simhash import near_duplicates
from loomkit.llm.toxicity import toxicity, train_toxicity_model
from loomkit.session import fresh_dir
from loomkit.sources.tables import read_table, spread_small_scan


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language that could be learned."""
    found = identify_languages(spread_small_scan(docs), read_table(spark, sf_dir, "documents"))
    return found.where(F.col("language.lang") != UNKNOWN).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a chance of 0.7 or more."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return spread_small_scan(docs).where(toxicity(spark, "text", model) < 0.7)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the latest document of each text."""
    return _without(docs, mark_duplicates(spread_small_scan(docs), keep="largest").where(~F.col("kept")))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(docs, near_duplicates(spread_small_scan(docs)).where("doc_id != component_id"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack_texts(spread_small_scan(docs))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``.  Each stage's result is written
    to the shared work folder and read again, so a lost executor costs no more
    than the stage it was in."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
