"""Tokenized documents in ORC files that readers can split by stripe and prune by document id."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import SLICE, quoted

#: Id that ends every document.
END_ID = 0

STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1_000

#: Stretches of text whose tokens a worker remembers before it starts anew.
REMEMBERED = 1_500_000

#: White space as the tokenizer sees it: Python's, without four control characters.
_W, _X = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: Byte-level BPE never merges across these cuts: before white space, and between letters or
#: digits and other characters, but for apostrophes, which may begin a contraction.
STRETCHES = re.compile(rf"{_W}*(?:[^\W_]+|(?:[^\w\s']|[_\x1c-\x1f])++(?!')|{_X}+)|{_W}+")

#: The tokenizer's own alphabet: printable Latin-1 characters stand for their bytes, characters from 256 on for the rest.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
ALPHABET = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


class Encoder:
    """Little-endian 32-bit token ids of texts, encoding every distinct stretch once.

    Special tokens written out in a text become their own id, as the
    tokenizer does by default, unless ``plain_special_tokens`` makes them
    ordinary text.  After ``remembered`` stretches it starts anew.
    """

    def __init__(self, tokenizer_json: str, plain_special_tokens: bool = False, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain_special_tokens
        special = [] if plain_special_tokens else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, bytes] = {}
        self.remembered = remembered
        self.model = self.tokenizer.model

    def ids(self, stretch: str) -> list[int]:
        """Token ids of one stretch; a single word needs none of the tokenizer's cutting."""
        if stretch.removeprefix(" ").isalpha():
            return [t.id for t in self.model.tokenize(stretch.encode().decode("latin-1").translate(ALPHABET))]
        return self.tokenizer.encode(stretch, add_special_tokens=False).ids

    def stretches(self, text: str) -> list[str]:
        """The text in parts that are encoded apart from each other; special tokens are parts of their own."""
        if not (self.special and self.special.search(text)):
            return STRETCHES.findall(text)
        found, at = [], 0
        for m in self.special.finditer(text):
            found += [*STRETCHES.findall(text[at : m.start()]), m[0]]
            at = m.end()
        return found + STRETCHES.findall(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self.stretches, texts))
        if len(self.known) > self.remembered:
            self.known.clear()
        for stretch in {s for stretches in cut for s in stretches if s not in self.known}:
            self.known[stretch] = np.array(self.ids(stretch), "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """One encoder per worker process, so that a task starts with what earlier ones have learned."""
    return Encoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write it to ORC files under ``path`` in ascending id order.

    Columns: the id, ``part`` (the number of the task that wrote it),
    ``part_start`` (token ids before the document in that part), ``n_tokens``
    and ``ids``, each document ended by id 0.  NULL and
    empty texts hold only that end.  Rows with equal ids are ordered by their
    text.  Parts follow each other by number.  ORC stores the ids with integer
    run-length encoding; row indexes and a Bloom filter on the id let a reader
    skip what it does not need, and each stripe can be a task of its own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col(quoted(id_col)).alias("doc_id"), F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("part int, part_start bigint, n_tokens bigint, ids array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, task = encoder_of(tokenizer_json), 0, TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                numbers = pa.array(np.full(len(counts), task, np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), numbers, pa.array(start + offsets[:-1]), pa.array(counts), lists], names=schema.names)
                start += int(offsets[-1])

    options = {"orc.stripe.size": STRIPE_BYTES, "orc.row.index.stride": INDEX_ROWS, "orc.create.index": "true", "orc.bloom.filter.columns": "doc_id"}
    rows.mapInArrow(run, schema).write.mode("errorifexists").options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` reach the files' statistics and Bloom filters.  The
    offsets come from one sum per part, so no document is read for another's.
    """
    rows = spark.read.orc(path)
    before, bases = 0, []
    for part, total in sorted(map(tuple, rows.groupBy("part").agg(F.sum("n_tokens")).collect())):
        bases.append((part, before))
        before += total
    bases = spark.createDataFrame(bases, "part int, base bigint")
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as unsigned 32-bit little-endian integers."""
    schema = T.StructType([tokens.schema["doc_id"], *T.StructType.fromDDL("start bigint, n_tokens bigint, ids_crc32 bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:], strict=False)]
            counts = pa.array(np.diff(offsets).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), counts, pa.array(sums, pa.int64())], names=schema.names)

    return tokens.select("doc_id", "start", "ids").mapInArrow(run, schema)
