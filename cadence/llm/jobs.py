"""The corpus operators bound to a folder of tables stored as ``<name>.parquet``.

Every job reads its whole table. Results carry digests of what an operator made - hashes and
counts of texts, ids and payloads - so that runs can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (
    alignment, archives, chat, decontamination, licenses, packing, quality_model, quality_rules, shards, simhash, toxicity,
    url_filter, whitening,
)
from cadence.tables import read_table

#: Sections of the page hosts that are blocked or allowed whatever their pages look like.
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)
SHARDS = 24


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's url, by the listed rules or else by its template.

    Templates learn from pages whose url names a spam trade or whose source is noisy.
    """
    pages = read_table(spark, tables_dir, "pages")
    bad = F.when(url_filter.names_spam(F.col("url")), True).otherwise(url_filter.noisy_source(F.col("html")))
    return url_filter.judge_urls(pages, URL_RULES, bad)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the least id of those within reach of two bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back."""
    records = archives.read_archives(archives.write_archives(read_table(spark, tables_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the formatted text."""
    read = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it contains."""
    found = decontamination.benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")


def _held_out(parts: int, part: int):
    """Whether a document is kept from fitting, by the checksum of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _scored(docs: DataFrame, held_out) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from fitting."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(5, 0)
    model = toxicity.toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return _scored(toxicity.with_toxicity(docs.select("doc_id", "text"), model), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out from fitting."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(3, 1)
    model = quality_model.quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return _scored(quality_model.with_quality(docs.select("doc_id", "text"), model), held_out)


def ranks_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as sequences of 2048 tokens and list the pieces in them."""
    return packing.write_sequences(read_table(spark, tables_dir, "documents"), ranks_file())


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 24 shards of equal row counts and list what lies in them."""
    text = F.coalesce("text", F.lit(""))
    digests = {"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}
    docs = read_table(spark, tables_dir, "documents").withColumns(digests)
    placed = shards.with_shards(docs, ["doc_id", *digests], SHARDS).drop(*digests)
    return shards.write_shards(placed).withColumns(digests).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its 32 principal components, one row for each.

    Entries are whole sixty-fourths, moved to be positive, so that ``deviation`` is exact: the
    squared distance from the mean, times the square of how many vectors there are. It is null
    where that exceeds a long, as it can with more than some ten million vectors.
    """
    rows = whitening.finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    whitened, learned = whitening.whiten(rows.select("vec_id", whole.alias("embedding")))
    totals = F.array(*[F.lit(int(total)) for total in learned.totals]).cast("array<long>")
    away = F.zip_with("vector", totals, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(learned.count)), total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, c: F.try_add(total, F.try_multiply(c, c)))
    shares = F.array(*[F.lit(float(v / learned.whole_variance)) for v in learned.variances]).cast("array<double>")
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(learned.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(whitened, learned)).alias("identity_error"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary cover every document together."""
    return alignment.aligned_documents(
        read_table(spark, tables_dir, "documents"), ranks_file(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
