"""Market-basket mining: itemsets found in blocks of baskets, then counted over all of them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.session import run_dir

BLOCK = 1 << 16
"""Baskets that are searched together; a block has at least so many (or all) and less than about twice as many."""


def _bitmaps(lists: pa.ChunkedArray, codes: pa.Array) -> np.ndarray:
    """One row of bits per code: which of the item lists hold it."""
    held = np.zeros((len(codes), -(-len(lists) // 64) * 8), np.uint8)
    start = 0
    for chunk in lists.chunks:
        place = pc.index_in(chunk.flatten(), value_set=codes)
        known = place.is_valid().to_numpy(zero_copy_only=False)
        basket = start + pc.list_parent_indices(chunk).to_numpy()[known]
        np.bitwise_or.at(held, (place.drop_null().to_numpy(), basket >> 3), np.left_shift(1, basket & 7).astype(np.uint8))
        start += len(chunk)
    return held.view(np.uint64)


def _grow(prefix: tuple[int, ...], places: np.ndarray, held: np.ndarray, least: float) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every itemset that extends ``prefix`` and is in at least ``least`` baskets, with their number."""
    n = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
    often = n >= least
    places, held, n = places[often], held[often], n[often]
    for i, place in enumerate(places.tolist()):
        found = (*prefix, place)
        yield found, int(n[i])
        if i + 1 < len(places):
            yield from _grow(found, places[i + 1 :], held[i + 1 :] & held[i], least)


def _count(itemsets: list[tuple[int, ...]], held: np.ndarray) -> Iterator[int]:
    """In how many baskets each itemset is; sorted itemsets share the work for their common beginnings."""
    path: list[tuple[int, np.ndarray]] = []
    for items in itemsets:
        same = 0
        while same < min(len(path), len(items)) and path[same][0] == items[same]:
            same += 1
        del path[same:]
        for place in items[same:]:
            path.append((place, path[-1][1] & held[place] if path else held[place]))
        yield int(np.bitwise_count(path[-1][1]).sum(dtype=np.int64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ChunkedArray]:
    """The item lists of a task, at most four blocks' worth at a time."""
    lists, rows = [], 0
    for batch in batches:
        lists.append(batch.column(0))
        rows += len(batch)
        if rows >= 4 * BLOCK:
            yield pa.chunked_array(lists)
            lists, rows = [], 0
    if rows:
        yield pa.chunked_array(lists)


def _mine(baskets: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """(itemsets with ``freq``, number of baskets).

    An itemset that is frequent among all baskets is as frequent in at least
    one block, so the itemsets of the blocks are all that have to be counted.
    Baskets are dealt evenly to blocks, which keeps chance finds few.  Only
    frequent codes and itemsets are gathered; their number depends on the
    support asked for, not on the number of baskets.
    """
    spark, path = baskets.sparkSession, run_dir(baskets.sparkSession, "baskets")
    baskets.where(F.col("items").isNotNull()).select(F.array_distinct("items").alias("items")).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.count()
    least = max(1, math.ceil(min_support * total))
    kind = stored.schema["items"].dataType
    singles = stored.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    codes = [r.item for r in singles.orderBy("n", "item").collect()]  # rare ones first leave fewer baskets to search

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.chunked_array([b.column(0) for b in batches] or [pa.array([], pa.list_(pa.null()))])
        if len(lists) and codes:
            held = _bitmaps(lists, pa.array(codes, lists.type.value_type))
            found = [items for items, _ in _grow((), np.arange(len(codes)), held, least * len(lists) / total * (1 - 1e-12))]
            for i in range(0, len(found), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(found[i : i + 10_000], pa.list_(pa.int32()))], names=["places"])

    dealt = stored.repartition(max(1, total // BLOCK))
    candidates = sorted(tuple(r.places) for r in dealt.mapInArrow(search, "places array<int>").distinct().collect())
    shared = spark.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in _blocks(batches):
            n = list(_count(shared.value, _bitmaps(lists, pa.array(codes, lists.type.value_type))))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n, pa.int64())], names=["itemset", "n"])

    counts = stored.mapInArrow(count, "itemset int, n bigint").groupBy("itemset").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [sorted(codes[place] for place in shared.value[i]) for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(items, to_arrow_type(kind)), batch.column(1)], names=["items", "freq"])

    return counts.mapInArrow(name, T.StructType([T.StructField("items", kind), T.StructField("freq", T.LongType())])), total


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every itemset in at least ``min_support`` of baskets; codes ascending.

    ``baskets`` has one ``items`` array of codes per basket.
    """
    return _mine(baskets, min_support)[0]


def association_rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Single-consequent rules from the frequent itemsets, with confidence, lift and support."""
    found, total = _mine(baskets, min_support)
    path = run_dir(baskets.sparkSession, "itemsets")
    found.write.parquet(path)
    itemsets = baskets.sparkSession.read.schema(found.schema).parquet(path)
    split = itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = split.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "freq")
    given = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("freq") / F.col("given")
    return (
        rules.join(given, "antecedent")
        .join(single, "consequent")
        .where(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            confidence.alias("confidence"),
            (confidence / (F.col("alone") / F.lit(total))).alias("lift"),
            (F.col("freq") / F.lit(total)).alias("support"),
        )
    )
