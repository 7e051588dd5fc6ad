"""Encode text into SentencePiece ids through lattices of pieces, built for thousands of distinct words at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.pieces import SPACE, Vocabulary, read_vocabulary, units
from tillroll.llm.texts import SLICE, quoted

#: Longer words are encoded one by one, as the others' lattices are walked in step.
LONG_WORD = 64

#: Bytes of text whose new words are looked up together; a longer text is taken alone.
CHUNK_BYTES = 2 << 20

#: Words that are served by one set of lattices.
SERVED = 1 << 14

#: Encoded words that a task remembers from chunk to chunk.
REMEMBERED = 1 << 18

#: Ids that are turned into text at a time.
DECODED = 1 << 16


@dataclass(frozen=True)
class PieceTable:
    """All beginnings of pieces, numbered from 1; 0 is the empty one.

    ``steps`` are the sorted pairs of a beginning and the character after it,
    as one number each, and ``leads`` the longer beginnings they lead to.
    ``ids`` and ``scores`` are those of the pieces, by their number; other
    beginnings have the id -1.
    """

    steps: np.ndarray
    leads: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def piece_table(vocabulary: Vocabulary) -> PieceTable:
    numbers: dict[int, int] = {}
    found = {}
    for piece, own in vocabulary.scores.items():
        at = 0
        for char in piece:
            at = numbers.setdefault(at << 21 | ord(char), len(numbers) + 1)
        found[at] = own
    ids, scores = np.full(len(numbers) + 1, -1, np.int32), np.full(len(numbers) + 1, -np.inf)
    places = list(found)
    ids[places], scores[places] = zip(*found.values(), strict=True)
    steps = np.fromiter(numbers, np.int64, len(numbers))
    order = np.argsort(steps)
    return PieceTable(steps[order], order + 1, ids, scores)


def first_unknown(vocabulary: Vocabulary) -> int:
    """Ids from here on stand for unknown characters: this and their code point."""
    return max(i for i, _ in vocabulary.scores.values()) + 1


def lattice(chars: np.ndarray, ends: np.ndarray, table: PieceTable, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the pieces at every place of ``chars``, by length less one; no piece scores minus infinity.

    ``ends`` is where the word of each place ends.  All substrings are joined
    with the table a character at a time, as long as they begin a piece.  A
    character that is no piece gets an edge of its own.
    """
    ids = np.full((vocabulary.longest, len(chars)), -1, np.int32)
    scores = np.full(ids.shape, -np.inf)
    places, begun = np.arange(len(chars)), np.zeros(len(chars), np.int64)
    for size in range(vocabulary.longest):
        inside = places + size < ends[places]
        places, begun = places[inside], begun[inside]
        wanted = begun << 21 | chars[places + size]
        met = np.minimum(np.searchsorted(table.steps, wanted), len(table.steps) - 1)
        known = table.steps[met] == wanted
        places, begun = places[known], table.leads[met[known]]
        ids[size, places], scores[size, places] = table.ids[begun], table.scores[begun]
    unknown = ids[0] < 0
    ids[0, unknown], scores[0, unknown] = first_unknown(vocabulary) + chars[unknown], vocabulary.unknown_score
    return ids, scores


def spell(ids: np.ndarray, vocabulary: Vocabulary, unknown: int) -> bytes:
    """The ids as bytes of 32-bit integers, with unknown characters spelt out."""
    if ids.max(initial=0) >= unknown:
        spelt = ([i] if i < unknown else [vocabulary.byte_ids[b] for b in chr(i - unknown).encode("utf-8", "replace")] for i in ids.tolist())
        ids = np.array([i for part in spelt for i in part])
    return ids.astype("<i4").tobytes()


def encode_words(words: list[str], table: PieceTable, vocabulary: Vocabulary) -> dict[str, bytes]:
    """Each word with the ids along the best path through its lattice; of equal paths that with the longest last piece.

    The words go through their lattices in step, longest first, so that those
    which reach a position are always the first ones.
    """
    words = sorted(words, key=len, reverse=True)
    sizes = np.array(list(map(len, words)))
    chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    ids, scores = lattice(chars, np.repeat(starts + sizes, sizes), table, vocabulary)

    best, last = np.zeros((sizes[0] + 1, len(words))), np.zeros((sizes[0] + 1, len(words)), np.int64)
    for end in range(1, sizes[0] + 1):
        n = np.searchsorted(-sizes, -end, "right")
        top, size_of = np.full(n, -np.inf), np.zeros(n, np.int64)
        for size in range(min(end, vocabulary.longest), 0, -1):
            through = scores[size - 1, starts[:n] + end - size] + best[end - size, :n]
            better = through > top
            top[better], size_of[better] = through[better], size
        best[end, :n], last[end, :n] = top, size_of

    path, left, on = np.zeros((len(words), sizes[0]), "<i4"), sizes.copy(), np.arange(len(words))
    first = np.full(len(words), sizes[0])
    while len(on):
        size = last[left[on], on]
        left[on] -= size
        first[on] -= 1
        path[on, first[on]] = ids[size - 1, starts[on] + left[on]]
        on = on[left[on] > 0]
    packed, width = path.tobytes(), 4 * sizes[0]
    row_ends = range(width, len(packed) + 1, width)
    found = {w: packed[end - width + 4 * start : end] for w, start, end in zip(words, first.tolist(), row_ends, strict=True)}
    unknown = first_unknown(vocabulary)
    for i in np.flatnonzero((path >= unknown).any(axis=1)).tolist():
        found[words[i]] = spell(path[i, first[i] :], vocabulary, unknown)
    return found


def encode_long_word(word: str, vocabulary: Vocabulary, unknown: int) -> list[int]:
    """The same best path as :func:`encode_words`, in a loop over one word."""
    best, last = [0.0], [(0, 0)]
    for end in range(1, len(word) + 1):
        score, edge = -math.inf, (0, 0)
        for size in range(min(end, vocabulary.longest), 0, -1):
            i, own = vocabulary.scores.get(word[end - size : end], (None, 0.0))
            if i is None and size == 1:
                i, own = unknown + ord(word[end - 1]), vocabulary.unknown_score
            if i is not None and own + best[end - size] > score:
                score, edge = own + best[end - size], (size, i)
        best.append(score)
        last.append(edge)
    ids, end = [], len(word)
    while end:
        ids.append(last[end][1])
        end -= last[end][0]
    return ids[::-1]


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` and ``ids``, the piece ids of each whole text.

    The best segmentation by the scores of ``model_file`` is found once for
    every distinct word of a chunk of texts, and remembered for the next ones.
    Texts stay where they are: nothing is shuffled or stored on the way.
    Unknown characters become the ids of their UTF-8 bytes.  NULL and empty
    texts have no ids.  ``carry`` is by default all columns but the text; a
    carried column called ``ids`` is replaced.  Repeated rows stay.
    """
    vocabulary = read_vocabulary(model_file)
    table, unknown = piece_table(vocabulary), first_unknown(vocabulary)
    kept = [c for c in (carry or [c for c in docs.columns if c != text_col]) if c.lower() != "ids"]
    frame = docs.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(text_col)).cast("string").cast("binary").alias("text to encode"))
    schema = T.StructType([*frame.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt: dict[str, bytes] = {}

        def encode(part: pa.RecordBatch, texts: list[list[str]]) -> pa.RecordBatch:
            if len(spelt) > REMEMBERED:
                spelt.clear()
            new = list(set().union(*texts).difference(spelt))
            short, long = [w for w in new if len(w) <= LONG_WORD], [w for w in new if len(w) > LONG_WORD]
            for at in range(0, len(short), SERVED):
                spelt.update(encode_words(short[at : at + SERVED], table, vocabulary))
            for word in long:
                spelt[word] = spell(np.array(encode_long_word(word.replace(" ", SPACE), vocabulary, unknown)), vocabulary, unknown)
            encoded = [b"".join(map(spelt.__getitem__, text)) for text in texts]
            for word in long:
                del spelt[word]
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            return pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*kept, "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                start, texts, size = 0, [], 0
                for i, text in enumerate(part.column(len(kept))):
                    body = text.as_py() or b""
                    if size and size + len(body) > CHUNK_BYTES:
                        yield encode(part.slice(start, i - start), texts)
                        start, texts, size = i, [], 0
                    texts.append(units(body.decode("utf-8", "replace")))
                    size += len(body)
                yield encode(part.slice(start), texts)

    return frame.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids spell in column ``name``; NULL ids give NULL."""
    vocabulary = read_vocabulary(model_file)
    kept = [c for c in encoded.columns if c.lower() != name.lower()]
    frame = encoded.select(*(F.col(quoted(c)) for c in kept))
    schema = T.StructType([*frame.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary.scores.items()}
        spelt |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        letters, sizes = np.frombuffer(b"".join(spelt.values()), np.uint8), np.full(max(spelt) + 1, -1)
        sizes[list(spelt)] = lengths = np.array(list(map(len, spelt.values())))
        starts = np.zeros(len(sizes), np.int64)
        starts[list(spelt)] = np.cumsum(lengths) - lengths

        def join(ids: np.ndarray) -> bytes:
            each = sizes[ids]
            shift = starts[ids] - (np.cumsum(each) - each)
            return letters[np.repeat(shift, each) + np.arange(each.sum())].tobytes()

        def decode(ids: np.ndarray) -> str:
            return b"".join([join(ids[i : i + DECODED]) for i in range(0, len(ids), DECODED)])[1:].decode("utf-8", "replace")

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [decode(x.values.to_numpy()) if x.is_valid else None for x in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*kept, name])

    return frame.mapInArrow(run, schema)
