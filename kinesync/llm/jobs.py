"""Training-data jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.llm.ball_search import top_k, whole_vectors
from kinesync.llm.license_scan import find_licenses, fit_licenses
from kinesync.llm.mixing import mix_sources
from kinesync.llm.near_copies import Likeness, near_copy_components
from kinesync.llm.ngram_join import ngram_components
from kinesync.llm.packing import pack, token_pieces
from kinesync.llm.personal_data import BASE_KINDS, find_personal_data
from kinesync.llm.quality_rules import fit_quality, judge
from kinesync.llm.repeated_text import repeated_spans, without_spans
from kinesync.llm.secret_scan import KINDS, find_secrets, fit_secrets
from kinesync.llm.text_selection import fit_ratio, resample


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def _span_digest(found: DataFrame, base: list[str]) -> DataFrame:
    of = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(_listed(of(*base)).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 85 percent alike."""
    return near_copy_components(documents(spark, tables_dir), Likeness(shingle_words=3, similar_of_100=85))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    rest = without_spans(repeated_spans(documents(spark, tables_dir)))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("rest", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("rest").cast("string")).alias("text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order in which small sources are read up to twice as often as the largest one."""
    return mix_sources(documents(spark, tables_dir), max_repeats=2.0)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    docs = documents(spark, tables_dir)
    return _span_digest(find_secrets(docs, fit_secrets(docs)), KINDS[:3])


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that names a licence, with the licence's family."""
    docs = documents(spark, tables_dir)
    return find_licenses(docs, fit_licenses(docs))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    docs = documents(spark, tables_dir)
    return judge(docs, fit_quality(docs, _table(spark, tables_dir, "labels")))


def selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine tenths of all documents that most resemble those labelled good and harmless."""
    docs = documents(spark, tables_dir)
    target = _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return resample(docs, fit_ratio(docs, target), share=0.9)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024, with a checksum of the tokens."""
    pieces = token_pieces(documents(spark, tables_dir), vocabulary_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(whole_vectors(_table(spark, tables_dir, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and other personal data."""
    return _span_digest(find_personal_data(documents(spark, tables_dir)), BASE_KINDS)


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 5-word n-grams are at least 80 percent alike, by an exact join."""
    return ngram_components(documents(spark, tables_dir))
