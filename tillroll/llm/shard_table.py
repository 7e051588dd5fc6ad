"""Shard placement through a lookup table that the shards fill by taking turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import quoted

#: Slots of the table: a prime well above 100 times the number of shards keeps them within 1 % of each other.
SLOTS = 65_537


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big")


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot.

    Every shard prefers the slots in an order of its own: it starts at an
    offset and goes on by a step, both hashed from its name; as ``slots`` is a
    prime, that visits every slot.  The shards take turns, each claiming the
    next free slot of its order, until none is free.  Shards own equally many
    slots, give or take one, and when one comes or goes few other slots move.
    """
    if not is_prime(slots):
        raise ValueError("the number of slots must be a prime")
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("give one or more distinct shard names, at most one for each slot")
    owner = [-1] * slots
    at = [_number(f"offset {s}") % slots for s in shards]
    step = [_number(f"step {s}") % (slots - 1) + 1 for s in shards]
    left = slots
    while left:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                break
    return owner


def table_frame(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    rows = [(slot, i, shards[i]) for slot, i in enumerate(fill_table(shards, slots))]
    return spark.createDataFrame(rows, "slot int, shard int, shard_name string")


def place(docs: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot``, ``shard`` and ``shard_name`` (replaced if present).

    A row's slot is a hash of ``keys``; rows with equal keys go to one shard,
    and NULL keys are hashed as any other value.  The table has ``slots`` rows
    whatever the size of ``docs``, so it is broadcast and the rows stay where
    they are.
    """
    new = {"slot", "shard", "shard_name"}
    slot = F.pmod(F.xxhash64(*(F.col(quoted(k)) for k in keys)), F.lit(slots)).cast("int")
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() not in new]
    return docs.select(*kept, slot.alias("slot")).join(F.broadcast(table_frame(docs.sparkSession, shards, slots)), "slot").select(
        *kept, "slot", "shard", "shard_name"
    )


def write_shards(placed: DataFrame, path: str, files: int = 8) -> None:
    """Write placed rows as one folder per shard, each of about ``files`` files.

    Rows of a shard are spread over its files by a hash of the whole row, so
    that a large shard is not one task's work.
    """
    part = F.pmod(F.xxhash64(*(F.col(quoted(c)) for c in placed.columns)), F.lit(files))
    placed.repartition("shard", part).write.mode("errorifexists").partitionBy("shard").parquet(path)
