"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.llm.bpe import encode_texts
from opulens.llm.html_text import extract_text, train_extractor
from opulens.llm.language_model import score_texts
from opulens.llm.mixing import mix_sources, tokens_of
from opulens.llm.sharding import assign_shards, shard_of
from opulens.llm.simhash import near_duplicate_groups
from opulens.llm.topk import top_k
from opulens.llm.toxicity import score_toxicity, train_toxicity
from opulens.llm.warc import page_of, read_archives, write_archives
from opulens.sources.storage import new_output_path

SHARDS = 8
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 8 and its place there, with the shard it would
    have if a ninth were added."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


#: Documents carry no domain; sources are taken in groups of this many.
SOURCES_PER_DOMAIN = 5


def document_levels() -> list[Column]:
    """Domain, language and source of a document."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1)
    domain = F.when(number != "", F.floor(number.try_cast("double") / SOURCES_PER_DOMAIN).cast("long"))
    return [domain, F.col("lang"), F.col("source")]


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all tokens, drawn so that large domains, languages and sources
    weigh less than their size; small ones may repeat up to four times."""
    docs = table(spark, data_dir, "documents")
    total = docs.agg(F.sum(tokens_of(F.col("text")))).first()[0] or 0
    mixed = mix_sources(docs, document_levels(), budget=total / 2, temperature=0.5, epoch="epoch")
    return mixed.select("doc_id", "lang", "source", "epoch", tokens_of(F.col("text")).alias("n_tokens"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans"
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them.
    The vocabulary folder is named by the variable TOKENIZER_DIR."""
    coded = encode_texts(table(spark, data_dir, "documents"), vocabulary_file(), keep=["doc_id"])
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_file() -> str:
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.tiktoken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    path = new_output_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    found = read_archives(spark, path, payloads=False).where("kind <> 'gap'")
    return found.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), page_of("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = extract_text(pages, train_extractor(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
