"""Jobs that apply the operators to whole tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    bpe, collocations, jaccard_join, language_model, main_text, packing, quality_rules, repeated_passages, sharding, token_alignment, toxicity, url_rules,
)

#: Sites that are blocked or allowed by name, besides the rules for unwanted hosts.
SITE_RULES = (
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
)

#: Shards that the documents are dealt into.
SHARDS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text")
    decoded = bpe.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(documents(spark, data_dir).select("doc_id", "text"))
    failures = F.col("ledger.failures")
    base = quality_rules.passes(failures, "base")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *(f"ledger.{c}" for c in counts), (~base).alias("base_failed"),
                       (base & quality_rules.passes(failures)).alias("kept"), failures.alias("failures"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece of a document."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*SITE_RULES, *url_rules.UNWANTED_HOSTS])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def id_remainder(column: str, parts: int) -> Column:
    """Remainder of an id's CRC-32, taken over its decimal text; it deals ids into fixed parts."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityField:
    """Learn from the labels beside the documents, without a held-out quarter of them."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.learn_toxicity(docs, labels, id_remainder("doc_id", 4) != 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))
    score = F.col("toxicity.score")
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score"),
                         (score >= toxicity.TOXIC_AT).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, by a model that leaves out a held-out seventh of them."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = language_model.score_texts(documents(spark, data_dir).select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later copy of a passage of 50 words or more, with the document that has it first."""
    return repeated_passages.repeated_passages(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by links between sets of three-word shingles that are nine tenths alike."""
    return jaccard_join.near_duplicates(documents(spark, data_dir), size=3, percent=90)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, dealt into 24 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select("doc_id", "text")
    size = F.octet_length(text).cast("long") + 8
    digests = docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    dealt = sharding.shard_documents(digests, SHARDS, text="text_key", size=F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level and sentencepiece tokens of every document align, and how usual its links are."""
    first = token_alignment.BytePairTokens(tokenizer_file("byte_bpe_50k.tiktoken"))
    second = token_alignment.PieceTokens(tokenizer_file("piece_bpe_32k.model"))
    return token_alignment.alignment_statistics(documents(spark, data_dir), first, second)


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir)).withColumnRenamed("language", "lang")
