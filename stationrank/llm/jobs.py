"""The operators as jobs over the tables of one folder.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet, and returns a row per
document, page or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrank.llm import (
    bayes_minhash,
    collocations,
    decontamination,
    jaccard_join,
    language_mixture,
    order_minhash,
    packing,
    sequence_files,
    sharding,
    toxicity_grammar,
    url_filter,
    warc,
    whitening,
)
from stationrank.llm.sampling import held_out
from stationrank.llm.token_ids import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold test items of the benchmark, with the items."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language_mixture.identify(docs, language_mixture.learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def write_token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token sequences and reads their places and checksums back."""
    return sequence_files.round_trip(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url by the rule list."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reads back what the archives hold of it."""
    records = warc.round_trip(_table(spark, folder, "pages")).where(F.col("kind").isin("response", "revisit"))
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.when(F.col("kind") == "revisit", number("refers_to")).alias("refers_to"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order min-hash of every document and of an edited copy of it."""
    return order_minhash.fingerprint_edits(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    found = toxicity_grammar.judge(docs, toxicity_grammar.learn(docs, _table(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to nine tenths."""
    return jaccard_join.link_documents(_table(spark, folder, "documents"), width=3, percent=90)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, a row each, with what the fit says of them."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    whitened = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in (model.explained if model else [])]).cast("array<double>")
    return whitened.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word n-grams agree to eight tenths, and the one to keep of each."""
    return bayes_minhash.group_near_copies(_table(spark, folder, "documents"), width=4, percent=80)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.find_collocations(_table(spark, folder, "documents"))
