"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import compression_bands as bands
from tillroll.llm import chosen_path, decontaminate, maxent_lm, ngram_join, piece_lattice, secrets, shard_table, token_alignment, token_counts, token_orc, warc
from tillroll.session import run_dir
from tillroll.sources.tables import table_path

#: Shards of a training run with 64 readers.
SHARDS = [f"shard-{i:03d}" for i in range(64)]

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compression_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, compression ratios and the verdict of the quality rules for every document."""
    return bands.compression_bands(_table(spark, tables, "documents"), carry=["doc_id"]).select("doc_id", "quality.*")


def token_file_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Offset, length and checksum of every document in token files written for training."""
    path = run_dir(spark, "tokens")
    token_orc.write_tokens(_table(spark, tables, "documents"), path, tokenizer_file(BYTE_BPE))
    return token_orc.checksums(token_orc.read_tokens(spark, path))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, by its id."""
    return shard_table.place(_table(spark, tables, "documents").select("doc_id", "source", "n_chars"), SHARDS, ["doc_id"])


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary, for budgeting a training mix."""
    docs = _table(spark, tables, "documents")
    return token_counts.count_tokens(docs, tokenizer_file(PIECES), carry=["doc_id"]).select("doc_id", "tokens.*")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Type, length and digest of every page as read back from web archives."""
    path = run_dir(spark, "warc")
    pages = _table(spark, tables, "pages")
    warc.write_archives(pages, path)
    page = lambda c: F.substring_index(c, ":", -1).cast(pages.schema["page_id"].dataType)
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and the items they are from."""
    found = decontaminate.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), carry=["doc_id"])
    hits = F.size("passages.hits").cast("long")
    return found.select(
        "doc_id",
        "passages.n_words",
        hits.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
        F.col("passages.spans").alias("spans"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, counted by kind and listed as spans."""
    found = secrets.find_secrets(_table(spark, tables, "documents"), carry=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("secrets.spans", lambda s: s.kind != "entropy")
    count = lambda kind: F.size(F.filter("secrets.spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets.spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, with the length and checksum of the text they decode to."""
    model = tokenizer_file(PIECES)
    encoded = piece_lattice.encode_pieces(_table(spark, tables, "documents"), model, carry=["doc_id"])
    decoded = piece_lattice.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.length("text").cast("long").alias("n_chars"), F.crc32("text").alias("text_crc32")
    )


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a language model of the corpus, against plain word frequencies."""
    return maxent_lm.score_documents(_table(spark, tables, "documents"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_table(spark, tables, "documents"))


def chosen_path_components(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return chosen_path.near_duplicates(_table(spark, tables, "documents"))


def token_correspondences(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, for moving a model between vocabularies."""
    aligned = token_alignment.align_tokens(_table(spark, tables, "documents"), tokenizer_file(BYTE_BPE), tokenizer_file(PIECES))
    digest = F.when(F.col("n_links") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
