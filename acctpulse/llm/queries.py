"""Each corpus operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctpulse.llm import (
    decontamination,
    ngram_model,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
)
from acctpulse.llm.labelled import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, rule failures and the host-aware verdict of every document."""
    return quality_rules.judge(table(spark, folder, "documents"))


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24, with row counts at most one apart."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from toxic examples and unlabelled text."""
    docs = table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones."""
    docs = table(spark, folder, "documents")
    vectors = quality_classifier.word_vectors(docs)
    network = quality_classifier.train(docs, table(spark, folder, "labels"), vectors)
    return quality_classifier.score_documents(docs, vectors, network)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    docs = table(spark, folder, "documents")
    test = held_out(F.col("doc_id"), 7, 2)
    model = ngram_model.train(docs.where(~test))
    return ngram_model.score_documents(docs, model).select(
        "doc_id", test.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed."""
    docs = table(spark, folder, "documents")
    return suffix_dedup.removal_report(docs, suffix_dedup.find_repeats(docs))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
