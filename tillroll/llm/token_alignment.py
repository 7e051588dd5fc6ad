"""Align the tokens that two tokenizers make of the same text, and count which tokens correspond.

Both tokenizers cut a text into pieces with known byte lengths, so each gives
a rising list of end offsets.  Ends that both lists share cut the text into
groups.  Most groups hold one token of each side, and then the lists run in
parallel: ``aligned`` skips such stretches by comparing ever longer slices at
the present shift between the two positions, and walks token by token only
where the ends differ, which gives the next shift.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.pieces import SPACE
from tillroll.llm.texts import SLICE, quoted
from tillroll.llm.token_orc import ALPHABET, STRETCHES, Encoder
from tillroll.session import run_dir

#: Bytes of text whose token pairs are numbered together; a longer text is numbered alone.
CHUNK_BYTES = 4 << 20

#: Characters whose pieces may cross the cuts that hold for the first tokenizer; texts with them stay whole.
CROSSING = re.compile("[\r²]")

#: Stretches of text whose tokens a worker remembers, next to the links it holds.
REMEMBERED = 500_000

#: What ends with a link: both tokens and thus a group, the first tokenizer's token, or the second's.
BOTH, FIRST, SECOND = 0, 1, 2


def aligned(a: list[int], b: list[int]) -> bytearray:
    """What ends with each link between the tokens that end at ``a`` and ``b``, which must have the same last end."""
    ends, i, j, n = bytearray(), 0, 0, len(a)
    while i < n:
        start, width = i, 4
        here = a[i : i + width]
        while here and here == b[j : j + width]:
            i, j, width = i + len(here), j + len(here), 2 * width
            here = a[i : i + width]
        while width > 1 and i < n:  # the first difference lies within the last width tried
            width //= 2
            here = a[i : i + width]
            if here == b[j : j + width]:
                i, j = i + len(here), j + len(here)
        ends += bytes(i - start)
        if i < n:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    ends.append(FIRST)
                    i += 1
                    x = a[i]
                else:
                    ends.append(SECOND)
                    j += 1
                    y = b[j]
            ends.append(BOTH)
            i, j = i + 1, j + 1
    return ends


def positions(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of both tokens of each link: as many as have ended before."""
    return tuple(np.cumsum(ends != other) - (ends != other) for other in (SECOND, FIRST))


class Spelling:
    """The bytes that each token id of one tokenizer stands for."""

    def __init__(self, by_id: dict[int, bytes]):
        self.bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(x) for x in self.bytes], np.int64)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def ends(self, ids: np.ndarray) -> list[int]:
        return self.lengths[ids].cumsum().tolist()


def byte_level_spelling(tokenizer_json: str) -> Spelling:
    """Vocabulary entries of a byte-level tokenizer, whose characters stand for single bytes."""
    byte_of = {chr(c): b for b, c in ALPHABET.items()}
    return Spelling({i: bytes(map(byte_of.__getitem__, entry)) for entry, i in json.loads(tokenizer_json)["model"]["vocab"].items()})


def piece_spelling(model: sentencepiece.SentencePieceProcessor) -> Spelling:
    """Pieces in UTF-8 with their space mark as a space; byte pieces are that byte."""
    spelt = lambda i, piece: bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
    return Spelling({i: spelt(i, model.id_to_piece(i)) for i in range(model.get_piece_size())})


class Tokenizers:
    """Both tokenizers, giving the ids of texts that both spell without loss; each distinct stretch is encoded once."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        self.encoder = Encoder(tokenizer_json, plain_special_tokens=True)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.first, self.second = byte_level_spelling(tokenizer_json), piece_spelling(self.model)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.line_end = len(self.model.encode("\n"))

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches; None stands for one that a tokenizer can't spell."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({s for s in stretches if s not in self.known})
        # no piece crosses a line end, and after one the model adds no space
        for stretch, b in zip(new, self.model.encode([f"\n{s}" for s in new], num_threads=1), strict=True):
            a, b, spelt = self.encoder.ids(stretch), b[self.line_end :], stretch.encode()
            same = self.first.text(a) == spelt == self.second.text(b)
            self.known[stretch] = (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cut = []
        for text in texts:
            try:
                decoded = f" {text.decode()}" if text else ""
            except UnicodeDecodeError:
                decoded = ""
            cut.append([decoded] if CROSSING.search(decoded) else STRETCHES.findall(decoded))
        self.learn([s for stretches in cut for s in stretches])
        for stretches in cut:
            ids = [self.known[s] for s in stretches]
            yield tuple(np.frombuffer(b"".join([x[side] for x in ids]) if None not in ids else b"", "<i4") for side in (0, 1))


@lru_cache(maxsize=1)
def tokenizers_of(tokenizer_json: str, model_proto: bytes) -> Tokenizers:
    """One pair per worker process, so that a task starts with what earlier ones have learned."""
    return Tokenizers(tokenizer_json, model_proto)


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four runs of bytes of equal weight, which compress well when most numbers are small."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


#: A row is either a document with numbered links, or the token pairs that the numbers of its chunk stand for.
STORED = "chunk bigint, n_a bigint, n_b bigint, links binary, ends binary, a array<int>, b array<int>, n array<bigint>"


def store_links(docs: DataFrame, tokenizer_json: str, model_proto: bytes, id_col: str, text_col: str, path: str) -> None:
    """Encode and align every text once and write its links, with numbers for token pairs."""
    rows = docs.select(F.col(quoted(id_col)).alias("doc"), F.col(quoted(text_col)).cast("string").cast("binary").alias("body"))
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(STORED).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(tokenizer_json, model_proto)
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            links = np.concatenate([x[3] for x in held])
            pairs, place, counts = np.unique(links, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            numbers, at, out = rank[place], 0, []
            for doc, n_a, n_b, found, ends in held:
                out.append({"doc": doc, "chunk": chunk, "n_a": n_a, "n_b": n_b, "links": planes(numbers[at : at + len(found)]), "ends": ends})
                at += len(found)
            pairs = pairs[order]
            out.append({"chunk": chunk, "a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32), "n": counts[order]})
            return pa.RecordBatch.from_pylist(out, arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = part.column(1).to_pylist()
                for doc, text, (a, b) in zip(part.column(0).to_pylist(), texts, tokenizers.encode(texts), strict=True):
                    if held and size + len(text or b"") > CHUNK_BYTES:
                        yield flush()
                        chunk, held, size = chunk + 1, [], 0
                    ends = aligned(tokenizers.first.ends(a), tokenizers.second.ends(b))
                    left, right = positions(np.frombuffer(ends, np.uint8))
                    held.append((doc, len(a), len(b), (a[left].astype(np.int64) << 32) | b[right], bytes(ends)))
                    size += len(text or b"")
        if held:
            yield flush()

    rows.mapInArrow(run, schema).write.parquet(path)


class Groups(dict):
    """The text of a group of several links, by their numbers and ends; built when first asked for."""

    def __init__(self, a: list[str], b: list[str]):
        super().__init__()
        self.a, self.b = a, b

    def __missing__(self, group: tuple[bytes, bytes]) -> str:
        numbers, steps = np.frombuffer(group[0], "<u4").tolist(), group[1]
        firsts = ",".join([self.a[n] for n, step in zip(numbers, steps, strict=True) if step != SECOND])
        seconds = ",".join([self.b[n] for n, step in zip(numbers, steps, strict=True) if step != FIRST])
        found = self[group] = f"{firsts}|{seconds}"
        return found


def group_texts(links: np.ndarray, ends: bytes, groups: Groups, pairs: list[str]) -> str:
    """Groups in order as ``a1,a2|b1;a3|b2,b3``; ``pairs`` are the texts of groups of a single link."""
    out, at = [], 0
    numbers, packed, closing = links.tolist(), links.tobytes(), np.flatnonzero(np.frombuffer(ends, np.uint8) == BOTH)
    size = np.diff(closing, prepend=-1)
    several = np.flatnonzero(size > 1)
    for last, n in zip((closing[several] + 1).tolist(), size[several].tolist(), strict=True):
        first = last - n
        out += [pairs[k] for k in numbers[at:first]]
        out.append(groups[packed[4 * first : 4 * last], ends[first:last]])
        at = last
    out += [pairs[k] for k in numbers[at:]]
    return ";".join(out)


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers cut each whole text, and how usual their correspondences are in the corpus.

    ``tokenizer_file`` is a byte-level tokenizer (its side is called a), which
    is given the text with a space before it; ``model_file`` is a SentencePiece
    model (b), which adds that space itself.  Special tokens in a text are
    plain text.  Returns the id and

    * ``n_a``, ``n_b``: tokens of each side;
    * ``n_groups``: stretches between byte offsets where tokens of both end;
    * ``n_links``: pairs of tokens that overlap;
    * ``n_best``: links whose pair of ids is as frequent as any for its b id;
    * ``count_sum``: links in the corpus with the same pair of ids, summed over links;
    * ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and those that a tokenizer can't spell without loss,
    have no tokens: zeros and an empty ``groups``.  Repeated rows count as
    often as they occur.  Other columns are left out.  Texts are encoded once;
    frequencies stay distributed, and each chunk of documents gets those of
    its own pairs.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(model_file, "rb") as f:
        model_proto = f.read()
    path = run_dir(spark, "token-links")
    store_links(docs, tokenizer_json, model_proto, id_col, text_col, path)
    stored = spark.read.parquet(path)

    pairs = stored.where("n is not null").select("chunk", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    answers = pairs.drop("n").join(counts, ["a", "b"]).select("chunk", "place", "a", "b", "count", "best")

    result = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    schema = T.StructType([T.StructField(id_col, stored.schema["doc"].dataType), *T.StructType.fromDDL(result).fields])
    arrow = to_arrow_schema(schema)

    def use(table: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("place")
        count, best = known.column("count").to_numpy(), known.column("best").to_numpy()
        a, b = ([str(i) for i in known.column(side).to_pylist()] for side in "ab")
        both, several = [f"{x}|{y}" for x, y in zip(a, b, strict=True)], Groups(a, b)
        columns = [table.column(c) for c in ("doc", "n_a", "n_b", "links", "ends")]
        out = []
        for i in range(table.num_rows):
            doc, n_a, n_b, packed, ends = (c[i].as_py() for c in columns)
            links = from_planes(packed)
            groups = group_texts(links, ends, several, both)
            out.append((doc, n_a, n_b, ends.count(BOTH), len(links), int(best[links].sum()), int(count[links].sum()), groups))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [[]] * len(arrow), arrow, strict=True)], schema=arrow)

    texts = spark.read.parquet(path).where("n is null").select("chunk", "doc", "n_a", "n_b", "links", "ends")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(use, schema)
