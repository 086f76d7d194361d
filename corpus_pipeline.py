"""Turns raw documents into packed training sequences, one table per stage.

Poor documents go, one document of each group of near copies stays, secrets are masked, small sources are repeated to
reach the target mix, and the tokens of what is left are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.llm.jobs import documents, vocabulary_file
from kinesync.llm.mixing import mix_sources
from kinesync.llm.near_copies import near_copy_components
from kinesync.llm.packing import pack, token_pieces
from kinesync.llm.quality_rules import fit_quality, keep_good
from kinesync.llm.saved import saved
from kinesync.llm.secret_scan import fit_secrets, mask_secrets
from kinesync.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, fitted to the folder's labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return keep_good(docs, fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, by the smallest ``doc_id``: runs of five words, at least four fifths alike.

    Ids can be missing or repeated, so rows are told apart by a number of their own. It is stored with them, since
    numbering them again could give other numbers. Texts without words are only copies of one another if they share an id.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = near_copy_components(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))).withColumnRenamed("doc_id", "row")
    has_words = F.col("n_shingles") > 0
    kept = (groups.join(rows.select("row", "doc.doc_id"), "row")
            .groupBy(has_words, F.when(has_words | F.col("doc_id").isNull(), F.col("component_id")), F.when(~has_words, F.col("doc_id")))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"].alias("row")))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked and ``n_chars`` counted anew."""
    masked = mask_secrets(docs, fit_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def reach_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice."""
    times = (mix_sources(docs, max_repeats=2.0).groupBy(F.col("doc_id").alias("read"), F.col("source").alias("of"))
             .agg(F.count("*").cast("int").alias("times")))
    same = F.col("doc.doc_id").eqNullSafe(F.col("read")) & F.col("doc.source").eqNullSafe(F.col("of"))
    return (docs.select(F.struct("*").alias("doc")).join(times, same)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece of a document and its place in a sequence of 1024."""
    return pack(token_pieces(docs, vocabulary_file()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", reach_target_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in order over ``documents``, each written as Parquet and read again by the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "_")) + "/documents"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
