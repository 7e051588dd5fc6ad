"""From raw documents to piece ids for training, in five stages.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns piece ids in place of the text.  ``run``
writes every stage's result below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import compression_bands, decontaminate, ngram_join, piece_lattice, secrets
from tillroll.llm.queries import PIECES, tokenizer_file
from tillroll.session import run_dir
from tillroll.sources.tables import table_path

#: Name of the columns that stages add for a decision and drop again.
FOUND = "found by this stage"


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    judged = compression_bands.compression_bands(docs, name=FOUND)
    return judged.where(f"`{FOUND}`.kept").drop(FOUND)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id stay."""
    groups = ngram_join.near_duplicates(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    kept = docs.join(first, "doc_id", "left_semi").withColumn(FOUND, copy).where(f"`{FOUND}` = 1").drop(FOUND)
    return kept.unionByName(docs.where("doc_id is null"))


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    found = decontaminate.find_passages(docs, benchmark, name=FOUND)
    return found.where(F.size(f"`{FOUND}`.hits") == 0).drop(FOUND)


def secret_removal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the text by a mark; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace the text by its piece ids."""
    return piece_lattice.encode_pieces(docs, tokenizer_file(PIECES))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_removal),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
