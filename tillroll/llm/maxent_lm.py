"""A maximum-entropy language model with hashed features and word classes, trained and applied by Spark.

A word's probability is that of its class, given the classes of the two words
before it, times its probability within the class, given these words
themselves.  The class distribution is a softmax over hashed features: the last
class, the class before it (a skip feature), both together (an n-gram feature),
and a bias.  The most frequent words are classes of their own; the others are
classed by how they end, which tells languages and word forms apart.

Within a class, a Huffman tree leads to each frequent word and to all others
together.  Every turn in it is a maximum-entropy model of two outcomes with the
same kinds of features, hashed from the words before.  A word that is not
frequent gets its share of the others.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import BATCH_DOCS, answer, ask, deal
from tillroll.llm.texts import lower_words, quoted
from tillroll.session import run_dir

#: Classes: the end of a text, single frequent words, frequent word endings, and all other words.
HEAD_WORDS, ENDINGS = 40, 86
CLASSES = 1 + HEAD_WORDS + ENDINGS + 1

#: Bytes of a word that say its ending.
ENDING = 2

#: Buckets that pairs of classes are hashed into.
PAIR_BUCKETS = 2_048

#: Features that are active for a context.
ACTIVE = 4

#: Frequent words that are told apart by context, and the longest of them in bytes.
VOCABULARY, LONGEST = 65_536, 64

#: Buckets that turns and the words before them are hashed into, and features of a turn.
TURN_BITS, TURN_FEATURES = 20, 3
TURN_BUCKETS = 1 << TURN_BITS

#: Buckets whose sums are added up together.
BLOCK = 1 << 12

#: Words whose turns are handled together.
AT_ONCE = 65_536

#: Observations that the expected outcome of a turn counts for.
TURN_PRIOR = 4.0

STEPS = 12
PRIOR = 1.0


@dataclass(frozen=True)
class Classes:
    heads: dict[bytes, int]
    endings: dict[bytes, int]
    mass: tuple[float, ...]  # smoothed count of all words of a class, with a half for an unknown one

    def of(self, word: bytes) -> int:
        return self.heads.get(word) or self.endings.get(word[-ENDING:], CLASSES - 1)


@dataclass(frozen=True)
class Lexicon:
    """Numbers of words, and the turns that lead to them within their classes.

    A number below CLASSES stands for the words of that class without a number
    of their own.  The turns of number i are ``nodes`` and ``ways`` from
    ``start[i]`` to ``start[i + 1]``.
    """

    classes: Classes
    numbers: dict[bytes, int]
    class_of: np.ndarray
    start: np.ndarray
    nodes: np.ndarray
    ways: np.ndarray
    odds: np.ndarray  # of each node: log of the mass on its second side over that on its first
    rest: np.ndarray  # of each class: smoothed count of its words without a number, with a half for an unknown one

    def of(self, word: bytes) -> int:
        return self.numbers.get(word) or self.classes.of(word)


def in_training(doc_id: object, folds: int = 5, held_out: int = 1) -> bool:
    """Whether a document is learned from; the checksum of its id decides, and NULL counts as empty text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds != held_out


def features(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Weight rows that are active for contexts (class before last, last class)."""
    pair = (before.astype(np.uint64) * np.uint64(CLASSES) + last.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hashed = (pair >> np.uint64(40)) % np.uint64(PAIR_BUCKETS)
    return np.stack([np.zeros(len(last), np.int64), 1 + last, 1 + CLASSES + before, 1 + 2 * CLASSES + hashed.astype(np.int64)], axis=1)


def log_softmax(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class for each row of active features."""
    logits = weights[active].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def word_classes(counts: DataFrame) -> Classes:
    """Pick classes from (word, n): the largest words and endings by their number of tokens.

    Both results are of bounded size: a number of words, and sums for each of
    at most 65,793 endings.
    """
    heads = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word").collect()]
    heads = {bytes(w): i + 1 for i, w in enumerate(heads)}
    rest = counts.where(~F.col("word").isin(*map(bytearray, heads))) if heads else counts
    ending = F.when(F.octet_length("word") > ENDING, F.expr(f"substring(word, -{ENDING}, {ENDING})")).otherwise(F.col("word"))
    sums = rest.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    sums.sort(key=lambda r: (-r.n, bytes(r.ending)))
    endings = {bytes(r.ending): 1 + HEAD_WORDS + i for i, r in enumerate(sums[:ENDINGS])}
    mass = np.full(CLASSES, 0.5)
    for r in sums:
        mass[endings.get(bytes(r.ending), CLASSES - 1)] += r.n + 0.5 * r.words
    return Classes(heads, endings, tuple(mass.tolist()))


def most_frequent(counts: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """The ``limit`` most frequent words of (word, n) in this order, equally frequent ones in that of their bytes.

    Executors pick them, and the driver gets no other rows: ordering and
    collecting at once would send it as many from every partition.  The number
    of binary digits of the counts first tells which words can be among them.
    """
    spark, digits = counts.sparkSession, F.length(F.bin("n"))
    sizes = dict(counts.groupBy(digits).count().collect())
    least, found = 0, 0
    for least in sorted(sizes, reverse=True):
        found += sizes[least]
        if found >= limit:
            break
    path = run_dir(spark, "frequent-words")
    counts.where(digits >= least).orderBy(F.desc("n"), "word").limit(limit).select("word", "n").write.parquet(path)
    return sorted(((bytes(r.word), r.n) for r in spark.read.parquet(path).collect()), key=lambda r: (-r[1], r[0]))


def lexicon(counts: DataFrame, classes: Classes) -> Lexicon:
    """Number the most frequent words of (word, n) and build a Huffman tree for each class."""
    frequent = most_frequent(counts.where(F.octet_length("word") <= LONGEST), HEAD_WORDS + VOCABULARY)
    frequent = [(w, n + 0.5) for w, n in frequent if w not in classes.heads]
    class_of = np.array([*range(CLASSES), *(classes.of(w) for w, _ in frequent)], np.int64)
    rest = np.array(classes.mass)
    np.subtract.at(rest, class_of[CLASSES:], [n for _, n in frequent])
    leaves: list[list] = [[(rest[k], k)] for k in range(CLASSES)]
    for i, (_, n) in enumerate(frequent, CLASSES):
        leaves[class_of[i]].append((n, i))
    size, above, odds = len(class_of), {}, []
    for heap in leaves:
        heapq.heapify(heap)
        while len(heap) > 1:
            (a, first), (b, second) = heapq.heappop(heap), heapq.heappop(heap)
            above[first], above[second] = (len(odds), 0), (len(odds), 1)
            heapq.heappush(heap, (a + b, size + len(odds)))
            odds.append(np.log(b / a))
    start, turns = [0], []
    for i in range(size):
        while i in above:
            turns.append(above[i])
            i = size + above[i][0]
        start.append(len(turns))
    nodes, ways = np.array(turns, np.int64).reshape(-1, 2).T
    numbers = {w: i for i, (w, _) in enumerate(frequent, CLASSES)}
    return Lexicon(classes, numbers, class_of, np.array(start), nodes, ways, np.array(odds, np.float32), rest)


def turns(words: Lexicon, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Every turn of texts given as word numbers: (position, node, way, buckets of each feature), some words at a time."""
    before, last = (c.astype(np.uint32) + np.uint32(1) for c in contexts(numbers))
    seen = last * np.uint32(0x9E3779B1), before * np.uint32(0x85EBCA77), (last * np.uint32(0xC2B2AE3D) + before) * np.uint32(0x27D4EB2F)
    for i in range(0, len(numbers), AT_ONCE):
        begin = words.start[part := numbers[i : i + AT_ONCE]]
        n = words.start[part + 1] - begin
        position = np.repeat(np.arange(i, i + len(part)), n)
        step = np.arange(len(position)) + np.repeat(begin - np.cumsum(n) + n, n)
        node = words.nodes[step]
        mixed = node.astype(np.uint32) * np.uint32(0x165667B1)
        yield position, node, words.ways[step], [((s[position] ^ mixed) * np.uint32(0xCC9E2D51)) >> np.uint32(32 - TURN_BITS) for s in seen]


def in_groups(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Texts put one after another until they have AT_ONCE words, as short arrays take long for each word."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def observe(docs: DataFrame, shared: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """(start, weights, n): all that is learned from the order of words, in one pass over the texts.

    Each task sums up three numbers for every bucket of the turns: how often
    its features were active, how often the second way was taken then, and how
    often it was expected.  It also counts how often each class follows each
    pair of classes.  Spark adds up the tasks' sums by blocks.  A block of
    buckets gives ``weights``, by one step of iterative scaling, and a block
    of class events their numbers ``n``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value, {}
        expected = 1 / (1 + np.exp(-words.odds.astype(np.float64)))
        sums, events = np.zeros((3, TURN_BUCKETS)), np.zeros((1, CLASSES**3), np.int64)
        rows = (row for batch in batches for row in zip(batch.column(0), batch.column(1), strict=True))
        for numbers in in_groups(text_numbers(lower_words(text.as_py()), words, known) for doc, text in rows if in_training(doc.as_py())):
            ks = words.class_of[numbers]
            before, last = contexts(ks)
            np.add.at(events[0], (before * CLASSES + last) * CLASSES + ks, 1)
            for _, node, way, buckets in turns(words, numbers):
                second, share = way == 1, expected[node]
                for active in buckets:
                    np.add.at(sums[0], active, 1.0)
                    np.add.at(sums[1], active[second], 1.0)
                    np.add.at(sums[2], active, share)
        for counted, found in ((False, sums), (True, events)):
            for at in range(0, found.shape[1], BLOCK):
                if (block := found[:, at : at + BLOCK]).any():
                    data = (block if counted else block.astype(np.float32)).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([counted]), pa.array([at], pa.int32()), pa.array([data])], names=["counted", "start", "sums"])

    def add(table: pa.Table) -> pa.Table:
        weights = n = None
        if table.column("counted")[0].as_py():
            n = sum(np.frombuffer(s.as_py(), np.int64) for s in table.column("sums"))
        else:
            active, taken, expected = sum(np.frombuffer(s.as_py(), np.float32).astype(np.float64) for s in table.column("sums")).reshape(3, BLOCK)
            share = np.clip(expected / np.maximum(active, 1), 1e-6, 1 - 1e-6)
            odds = np.log((taken + TURN_PRIOR * share) / (active - taken + TURN_PRIOR * (1 - share))) - np.log(share / (1 - share))
            weights = (np.where(active > 0, odds, 0) / TURN_FEATURES).astype(np.float32).tobytes()
        arrays = [table.column("start")[:1], pa.array([weights], pa.binary()), pa.array([n], pa.list_(pa.int64()))]
        return pa.table(arrays, names=["start", "weights", "n"])

    rows = docs.select(F.col(quoted(id_col)), F.col(quoted(text_col)).cast("string").cast("binary"))
    sums = rows.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "counted boolean, start int, sums binary")
    return sums.groupBy("counted", "start").applyInArrow(add, "start int, weights binary, n array<bigint>")


def turn_weights(observed: DataFrame) -> np.ndarray:
    """Weights of the turns' features; their number is fixed."""
    weights = np.zeros(TURN_BUCKETS, np.float32)
    for r in observed.where("weights is not null").select("start", "weights").collect():
        weights[r.start : r.start + BLOCK] = np.frombuffer(r.weights, np.float32)
    return weights


def class_events(observed: DataFrame) -> DataFrame:
    """(event, n): how often each class follows each pair of classes."""
    events = observed.select("start", F.posexplode("n").alias("place", "n"))
    return events.where("n > 0").select((F.col("start") + F.col("place")).alias("event"), "n")


def turn_scores(words: Lexicon, weights: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Natural log-probability of the turns to each word of texts."""
    total = np.zeros(len(numbers))
    for position, node, way, buckets in turns(words, numbers):
        logit = words.odds[node] + sum(weights[b] for b in buckets)
        against = np.where(way, -logit, logit)
        lost = np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
        total -= np.bincount(position, lost, len(numbers))
    return total


def text_numbers(words: list[bytes], lexicon: Lexicon, known: dict[bytes, int]) -> np.ndarray:
    """Numbers of a text's words and its end; ``known`` remembers those of words seen before."""
    if len(known) > 1_000_000:
        known.clear()
    found = []
    for w in words:
        k = known.get(w)
        if k is None:
            k = known[w] = lexicon.of(w)
        found.append(k)
    return np.array([*found, 0], np.int64)


def contexts(ks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before last and the last class at each position of texts; each text starts as if after an end."""
    last = np.concatenate([[0], ks[:-1]])
    return np.where(last == 0, 0, np.concatenate([[0], last[:-1]])), last


def train(events: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights fitted to all events by gradient updates whose sums Spark computes.

    Each task returns the gradient and curvature of its share of the events,
    two arrays of fixed size; there are at most CLASSES cubed events, whatever
    the corpus.  A step divides one by the other, and by the number of active
    features, so that no step size has to be chosen.
    """
    shape = (1 + 2 * CLASSES + PAIR_BUCKETS, CLASSES)
    weights = np.zeros(shape)
    for _ in range(steps):
        frozen = weights.astype(np.float32)

        def run(batches: Iterator[pa.RecordBatch], frozen: np.ndarray = frozen) -> Iterator[pa.RecordBatch]:
            slope, bend = np.zeros(shape), np.zeros(shape)
            if parts := list(batches):
                event, n = (c.to_numpy() for c in pa.Table.from_batches(parts).columns)
                context, row = np.unique(event // CLASSES, return_inverse=True)
                seen = np.zeros((len(context), CLASSES))
                seen[row, event % CLASSES] = n
                active = features(context // CLASSES, context % CLASSES)
                p = np.exp(log_softmax(frozen, active))
                total = seen.sum(axis=1, keepdims=True)
                for f in active.T:
                    np.add.at(slope, f, seen - total * p)
                    np.add.at(bend, f, total * p * (1 - p))
            yield pa.RecordBatch.from_arrays([pa.array([slope.tobytes()]), pa.array([bend.tobytes()])], names=["slope", "bend"])

        slope, bend = np.zeros(shape), np.zeros(shape)
        for r in events.mapInArrow(run, "slope binary, bend binary").toLocalIterator():
            slope += np.frombuffer(r.slope).reshape(shape)
            bend += np.frombuffer(r.bend).reshape(shape)
        weights += np.clip((slope - PRIOR * weights) / (ACTIVE * bend + PRIOR), -2, 2)
    return weights.astype(np.float32)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch_docs: int = BATCH_DOCS) -> DataFrame:
    """Log10-probability of every whole text under a model learned from four fifths of the documents.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (smoothed word frequencies) and ``score`` (this model).  NULL and empty
    texts are an end alone.  Word counts cover all documents learned from;
    they stay distributed, and each batch of documents gets those of its own
    words.  Repeated rows are learned from and scored as often as they occur.
    """
    spark = docs.sparkSession
    dealt = deal(docs, text_col, [id_col], batch_docs)

    def words(table: pa.Table) -> tuple[list[bytes], dict]:
        counts: Counter[bytes] = Counter()
        for doc, text in zip(table.column(1).to_pylist(), table.column(2), strict=True):
            found = lower_words(text.as_py())
            counts.update(found if in_training(doc) else dict.fromkeys(found, 0))
        order = sorted(counts)
        return order, {"n": [counts[w] for w in order]}

    asked = ask(dealt, words, "binary", "n bigint")
    path = run_dir(spark, "word-counts")
    asked.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("batch", "place")).alias("to")).where("n > 0").write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    learned = F.crc32(F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")).cast("binary")) % 5 != 1
    ends = docs.where(learned).count()
    total, types = tokens + ends, distinct + (ends > 0)

    classes = word_classes(counts.select("word", "n"))
    shared = spark.sparkContext.broadcast(lexicon(counts.select("word", "n"), classes))
    observed_path, events_path = run_dir(spark, "observed-words"), run_dir(spark, "class-events")
    observe(docs, shared, id_col, text_col).write.parquet(observed_path)
    observed = spark.read.parquet(observed_path)
    class_events(observed).coalesce(6).write.parquet(events_path)
    weights = train(spark.read.parquet(events_path))
    turned = spark.sparkContext.broadcast(turn_weights(observed))

    pairs = np.arange(CLASSES**2)
    model = spark.sparkContext.broadcast((log_softmax(weights, features(pairs // CLASSES, pairs % CLASSES)) / np.log(10)).astype(np.float32))
    base = lambda n: np.log10((n + 0.5) / (total + 0.5 * (types + 1)))
    schema = T.StructType(
        [dealt.schema.fields[1], *T.StructType.fromDDL(
            "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        ).fields]
    )

    def use(table: pa.Table, found: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        coded = [np.array([number.setdefault(w, len(number)) for w in lower_words(text.as_py())], np.int64) for text in table.column(2)]
        order = sorted(number)
        place = np.empty(len(order), np.int64)
        place[[number[w] for w in order]] = np.arange(len(order))
        n = np.zeros(len(order) + 1, np.int64)
        n[found.column("place").to_numpy()] = found.column("n").to_numpy()
        n[-1] = ends
        known = shared.value
        numbers = np.array([*map(known.of, order), 0], np.int64)
        ks = known.class_of[numbers]
        share = np.where((numbers <= HEAD_WORDS) | (numbers >= CLASSES), 0.0, np.log10((n + 0.5) / known.rest[ks]))
        plain, rows = base(n), []
        texts = [np.append(place[text], len(order)) for text in coded]
        ids = iter(table.column(1).to_pylist())
        for at in in_groups(texts):
            k = ks[at]
            before, last = contexts(k)
            score = model.value[before * CLASSES + last, k] + share[at] + turn_scores(known, turned.value, numbers[at]) / np.log(10)
            ends_at = np.flatnonzero(at == len(order))
            starts = np.concatenate([[0], ends_at[:-1] + 1])
            sums = (np.add.reduceat(x, starts).tolist() for x in ((n[at] > 0).astype(np.int64), plain[at], score))
            for size, seen, plainly, scored in zip((ends_at - starts + 1).tolist(), *sums, strict=True):
                doc = next(ids)
                rows.append((doc, not in_training(doc), size, seen, total, plainly, scored))
        return pa.table([pa.array(c, f) for c, f in zip(zip(*rows, strict=True), types_of, strict=True)], names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_schema

    types_of = to_arrow_schema(schema).types
    answers = counts.select("n", F.explode("to").alias("to")).select("to.*", "n")
    return answer(dealt, answers, use, schema)
