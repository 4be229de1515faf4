"""The corpus operators applied to a folder's tables; each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.llm import (chat_format, decontamination, exact_dedup, language, link_trust, packing, secret_scan, sharding,
                         similarity_join, token_files, warc)
from cifload.sinks.store import new_store_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the id that stays of its group of equal texts, and whether it is this one."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    packed = packing.pack(_table(spark, folder, "documents"), with_ids=False)
    return packed.select(F.inline("pieces"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 percent common three-word shingles."""
    return similarity_join.similar_groups(_table(spark, folder, "documents"), words=3, similar=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    model = language.fit(docs.where("not held_out").select("text", "lang"))
    return language.identify(docs.drop("lang"), model, keep_text=False).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words and benchmark items of passages it shares with the benchmark."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        "contaminated", "longest", "spans")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by url rules, or by its host's place in the link graph."""
    return link_trust.judge_pages(_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for shards of at most 4 MB."""
    return sharding.assign_shards(_table(spark, folder, "documents"), limit=4 << 20)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as chat-template text, without snapshots that a longer one continues."""
    return chat_format.render(chat_format.maximal_conversations(_table(spark, folder, "conversations")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets found in it, by kind and place."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to compressed files and read back: their place, number and checksum."""
    path = new_store_root(spark, "token-files")
    token_files.write_token_ids(_table(spark, folder, "documents"), path)
    return token_files.read_token_ids(spark, path, with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back: its payload's size and digest, and the page that stores it."""
    path = new_store_root(spark, "web-archive")
    # Segments of 16 KB, so that long pages span several records.
    warc.write_archives(_table(spark, folder, "pages"), path, "page_id", "url", "html", segment=16 << 10)
    found = warc.read_captures(spark, path)
    return found.select(warc.capture_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        warc.capture_id(F.col("refers_to")).alias("refers_to"))
