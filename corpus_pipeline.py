"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
again for the next one.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.language import UNKNOWN, corpus_languages, identify_languages
from basketflow.llm.mixing import mix_sources
from basketflow.llm.near_duplicates import near_duplicates
from basketflow.llm.packing import document_key, pack_documents
from basketflow.llm.repeated_lines import drop_repeated_runs
from basketflow.session import materialize


def as_row(docs: DataFrame) -> Column:
    """All columns as one, so that their names can't clash with those of an operator."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows, with ``lang`` as it was found in the text."""
    found = identify_languages(docs.select(as_row(docs), "text"), corpus_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred earlier.

    A document of which less than a quarter is left was a copy of earlier ones, so the rest goes too, as do documents
    with nothing but white space.
    """
    left = drop_repeated_runs(docs.withColumn("n_chars", F.length("text").cast("long")))
    return (left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & (4 * F.length("text") >= F.col("n_chars")))
            .withColumn("n_chars", F.length("text").cast("long")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and those without an id.

    Rows with the same id and different texts are different documents.
    """
    keyed = docs.where("doc_id is not null").select(as_row(docs), document_key().alias("key"), "doc_id", "text")
    groups = near_duplicates(keyed, id_column="key").select("key", "component_id")
    kept = (keyed.select("key", "doc_id").join(groups, "key").groupBy("component_id")
            .agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*").union(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of its schedule.

    A document that a target cuts counts as taken where at least half of its words are in.
    """
    taken = (mix_sources(docs).where("size > 0").groupBy("doc_id")
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"), F.min("slot").alias("slot"))
             .where("times > 0").withColumnRenamed("doc_id", "of"))
    rows = (docs.select(as_row(docs), "doc_id").join(taken, F.col("doc_id").eqNullSafe(F.col("of")))
            .withColumn("time", F.explode(F.expr("sequence(1, times)"))))
    return rows.repartitionByRange("time", "slot", "doc_id").sortWithinPartitions("time", "slot", "doc_id").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated passages", drop_repeats),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
