"""Find passages of benchmark questions and answers in documents with one automaton."""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts, quoted
from tillroll.session import shared_dir

WINDOW = 10

#: Bytes of benchmark text whose automaton a worker holds; a longer benchmark is searched in several passes.
BLOCK_BYTES = 1_000_000

#: After lower-casing A-Z, all ASCII characters but digits and letters separate words.
SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

RESULT = "n_words bigint, hits array<int>, items array<string>, spans array<struct<start: int, end: int>>"


def normal_words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(SEPARATORS).split() if text else []


class Passages:
    """The automaton over all windows of the benchmark's items, fed with word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i : i + window])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, found in owners.items():
            self.automaton.add_word(words, (len(words), found))
        if owners:
            self.automaton.make_automaton()
        self.any = bool(owners)

    def find(self, text: bytes | None) -> tuple:
        words = normal_words(text)
        hits: set[int] = set()
        items: set[str | None] = set()
        if self.any and words:
            number = self.numbers.get
            for end, (length, found) in self.automaton.iter(tuple([number(w, 0) for w in words])):
                hits.update(range(end - length + 1, end + 1))
                items |= found
        return len(words), sorted(hits), sorted(x for x in items if x is not None), spans(text, hits)


def spans(text: bytes | None, hits: set[int]) -> list[dict]:
    """Code points of the original text that runs of hit words take up, end exclusive."""
    found: list[dict] = []
    if hits:
        for i, m in enumerate(WORD.finditer(text.decode("utf-8", "replace"))):
            if i in hits and found and i - 1 in hits:
                found[-1]["end"] = m.end()
            elif i in hits:
                found.append({"start": m.start(), "end": m.end()})
    return found


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    carry: list[str] | None = None,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    name: str = "passages",
) -> DataFrame:
    """``docs`` with a struct column ``name``: words, hit words, items and spans.

    A window is ``window`` consecutive words of an item, or all its words if
    it has fewer.  ``hits`` are the positions of document words inside any
    occurrence, ``items`` the sorted ids whose windows occur, ``spans`` the
    same hits as offsets in the original text.  NULL texts have no words and
    no hits; items without words match nothing; items with a NULL id are
    found but not named.

    Workers hold the automaton of ``block_bytes`` of benchmark text; a longer
    benchmark is dealt into blocks by hash and searched block by block, with
    the results so far kept in the shared checkpoint folder.
    """
    items = benchmark.select(
        F.col(quoted(item_col)).cast("string").alias("item"), F.col(quoted(item_text_col)).cast("binary").alias("body")
    ).distinct()
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    kept = docs.columns if carry is None else carry
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        part = [(r.item, bytes(r.body) if r.body is not None else None) for r in rows]
        last = block == blocks - 1
        columns = [*dict.fromkeys([*kept, *([] if last else [text_col]), *(["passages so far"] if block else [])])]

        def begin(part=part):
            passages = Passages(part, window)
            return lambda texts: list(map(passages.find, texts))

        found = map_texts(found, begin, RESULT, text_col, columns, name)
        if block:
            old, new = "`passages so far`", quoted(name)
            merged = [F.array_sort(F.array_union(f"{old}.{x}", f"{new}.{x}")).alias(x) for x in ("hits", "items", "spans")]
            found = found.withColumn(name, F.struct(F.col(f"{new}.n_words"), *merged)).drop("passages so far")
        if not last:
            shared_dir(docs.sparkSession)
            found = found.withColumnRenamed(name, "passages so far").checkpoint()
    return found.select(*(F.col(quoted(c)) for c in kept if c.lower() != name.lower()), quoted(name))
