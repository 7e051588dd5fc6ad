"""Find near-duplicate documents: an exact Jaccard join on word n-grams by T-occurrence search.

1. Documents are dealt into batches.  The batches ask, bucket by bucket of
   hash values, which of their n-grams occur in more than one distinct text.
   A document with more than a fifth of its n-grams to itself can't be linked.
2. The others, a small part of most corpora, meet in families: documents that
   share one of their rarest n-grams, enough of which every link must share.
3. Each family is compared with its most typical member.  Those that are not
   linked with it search their family's inverted lists with DivideSkip: short
   lists are merged, long ones are only probed for what the short ones found.
4. Links become components.  Equal texts are one document throughout.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.batches import BATCH_DOCS, answer, deal
from tillroll.llm.components import components
from tillroll.llm.texts import lower_words
from tillroll.session import run_dir

NGRAM = 5
PERCENT = 80

#: Family members whose inverted lists a task holds.
POOL = 1_024

#: Weight of probing against merging when lists are divided.
PROBE_COST = 0.01


def ngrams(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of all n-grams; a shorter text is one n-gram, one without words none."""
    words = lower_words(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    width = min(NGRAM, len(words))
    total = np.full(len(words) - width + 1 if words else 0, width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total)


def least_overlap(n):
    """The fewest n-grams that a set of ``n`` shares with any set it is linked to."""
    return -(-PERCENT * n // 100)


def linked(both, n, m):
    return 100 * both >= PERCENT * (n + m - both)


class Batch:
    """The distinct n-gram sets of a batch, each with the ids of the documents that have it."""

    def __init__(self, table: pa.Table):
        held: dict[bytes, list] = {}
        for doc, text in sorted(zip(table.column(1).to_pylist(), table.column(2).to_pylist(), strict=True), key=lambda x: (x[0] is None, x[0], x[1] or b"")):
            held.setdefault(ngrams(text).tobytes(), []).append(doc)
        self.docs = list(held.values())
        self.sets = [np.frombuffer(s, np.uint64) for s in held]
        self.every = np.concatenate([np.empty(0, np.uint64), *self.sets])
        self.distinct, self.place, self.counts = np.unique(self.every, return_inverse=True, return_counts=True)


def ask_buckets(dealt: DataFrame, buckets: int) -> DataFrame:
    """A row per batch and range of hash values: the n-grams there and in how many sets, 255 at most."""

    def run(table: pa.Table) -> pa.Table:
        batch = Batch(table)
        edges = np.searchsorted(batch.distinct, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
        edges = [*edges.tolist(), len(batch.distinct)]
        # 40 bits of a hash tell n-grams of a bucket apart; a rare clash only keeps a document that could have been left out
        low = (batch.distinct >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        few = np.minimum(batch.counts, 255).astype(np.uint8)
        parts = [(low[a:b].T.tobytes(), few[a:b].tobytes()) for a, b in zip(edges, edges[1:], strict=False)]
        number = table.column("batch")[0].as_py()
        return pa.table(
            {
                "bucket": pa.array(range(buckets), pa.int32()),
                "batch": pa.array([number] * buckets, pa.int32()),
                "hashes": pa.array([h for h, _ in parts], pa.binary()),
                "counts": pa.array([c for _, c in parts], pa.binary()),
            }
        )

    return dealt.groupBy("batch").applyInArrow(run, "bucket int, batch int, hashes binary, counts binary")


def count_buckets(asked: DataFrame) -> DataFrame:
    """For each question, how common its n-grams are in the corpus: 0 for one set, else a class that grows with the number."""

    def run(table: pa.Table) -> pa.Table:
        hashes = []
        for packed in table.column("hashes").to_pylist():
            wide = np.zeros((len(packed) // 5, 8), np.uint8)
            wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(5, -1).T
            hashes.append(wide.view("<u8").ravel())
        counts = np.concatenate([np.frombuffer(c, np.uint8) for c in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(place, weights=counts)
        common = np.minimum(np.ceil(8 * np.log2(np.maximum(total, 1))), 255).astype(np.uint8)[place]
        ends = np.cumsum([len(h) for h in hashes])
        found = [common[e - len(h) : e].tobytes() for h, e in zip(hashes, ends, strict=True)]
        return pa.table({"batch": table.column("batch"), "bucket": table.column("bucket"), "common": pa.array(found, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(run, "batch int, bucket int, common binary")


def ngram_sets(docs: DataFrame, id_col: str, text_col: str, batch_docs: int) -> DataFrame:
    """One row per distinct set of a batch: the documents, the set's size and digest, and what it shares.

    ``shared`` lists the n-grams found in other sets too, rarest first, in an
    order that is the same for all documents.  It is NULL where too few are
    shared for any link to another set.
    """
    dealt = deal(docs, text_col, [id_col], batch_docs)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = count_buckets(ask_buckets(dealt, buckets))
    kind = dealt.schema.fields[1].dataType
    schema = T.StructType([T.StructField("docs", T.ArrayType(kind)), *T.StructType.fromDDL("n bigint, digest binary, shared array<bigint>").fields])
    arrow = to_arrow_schema(schema)

    def use(table: pa.Table, found: pa.Table) -> pa.Table:
        batch = Batch(table)
        parts = sorted(zip(found.column("bucket").to_pylist(), found.column("common").to_pylist(), strict=True))
        common = np.frombuffer(b"".join(c for _, c in parts), np.uint8)[batch.place]
        rows, at = [], 0
        for members, hashes in zip(batch.docs, batch.sets, strict=True):
            often, at = common[at : at + len(hashes)], at + len(hashes)
            keep = np.flatnonzero(often)
            shared = None
            if len(hashes) and len(keep) >= least_overlap(len(hashes)):
                shared = hashes[keep[np.argsort(often[keep], kind="stable")]].view(np.int64)
            twins = shared is not None or len(members) > 1
            rows.append((members, len(hashes), hashlib.blake2b(hashes, digest_size=16).digest() if twins else None, shared))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    return answer(dealt, answers, use, schema)


def families(sets: DataFrame) -> DataFrame:
    """(id, family) of sets that share one of their rarest n-grams with another, directly or through others.

    Linked sets of ``n`` n-grams share at least ``least_overlap(n)``, so one of
    the ``n - least_overlap(n) + 1`` rarest is among them.
    """
    rarest = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("shared"))
    rare = sets.select("id", F.explode(F.slice("shared", F.lit(1), rarest.cast("int"))).alias("ngram"))
    first = rare.groupBy("ngram").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return components(rare.join(first, "ngram").select(F.col("id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "id").withColumnRenamed(
        "component", "family"
    )


class Lists:
    """Inverted lists of some sets, searched for all sets that share at least T n-grams with a query."""

    def __init__(self, sets: list[np.ndarray]):
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(every, kind="stable")
        self.owner = owner[order]
        self.ngrams, self.start, self.size = np.unique(every[order], return_index=True, return_counts=True)
        self.longest = int(self.size.max())

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and overlaps of the sets that reach ``least``, by DivideSkip."""
        at = np.searchsorted(self.ngrams, query)
        at = at[at < len(self.ngrams)] if len(self.ngrams) else at[:0]
        at = at[np.isin(self.ngrams[at], query)]
        at = np.unique(at)
        at = at[np.argsort(self.size[at], kind="stable")]
        skipped = min(int(least / (PROBE_COST * np.log2(self.longest + 1) + 1)), least - 1, len(at))
        short, long = at[: len(at) - skipped], at[len(at) - skipped :]
        merged = np.concatenate([np.empty(0, np.int64), *(self.owner[s : s + n] for s, n in zip(self.start[short], self.size[short], strict=True))])
        found, overlap = np.unique(merged, return_counts=True)
        found, overlap = found[overlap >= least - skipped], overlap[overlap >= least - skipped]
        for i in range(len(long) - 1, -1, -1) if len(found) else ():
            entries = self.owner[self.start[long[i]] : self.start[long[i]] + self.size[long[i]]]
            place = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            overlap = overlap + (entries[place] == found)
            if i % 16 == 0:  # those that the lists left can't lift to the threshold are done
                found, overlap = found[overlap + i >= least], overlap[overlap + i >= least]
        return found[overlap >= least], overlap[overlap >= least]


def search_pool(table: pa.Table) -> list[tuple]:
    """Links that join the queries of a pool with its indexed sets: one per newly connected set, not all pairs."""
    ids, sizes = table.column("id").to_pylist(), table.column("n").to_pylist()
    sets = [np.array(s, np.int64) for s in table.column("shared").to_pylist()]
    indexed = [i for i, x in enumerate(table.column("indexed").to_pylist()) if x]
    if not indexed:
        return []
    lists, root, links = Lists([sets[i] for i in indexed]), list(range(len(ids))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for q, asks in enumerate(table.column("query").to_pylist()):
        if asks:
            for i, both in zip(*map(np.ndarray.tolist, lists.search(sets[q], least_overlap(sizes[q]))), strict=True):
                i = indexed[i]
                if top(i) != top(q) and linked(both, sizes[q], sizes[i]):
                    root[top(i)] = top(q)
                    links.append((ids[q], ids[i]))
    return links


def links(sets: DataFrame, pool: int = POOL) -> DataFrame:
    """(a, b): enough links between the sets (id, n, shared) to connect all that are connected.

    Members of a family that are linked with its most typical one need no
    further search.  The others search all members, in pools of bounded size:
    small families share a pool, and large ones are split, every part of the
    searching members with every part of all.
    """
    path = run_dir(sets.sparkSession, "families")
    sets.join(families(sets), "id").write.parquet(path)
    members = sets.sparkSession.read.parquet(path)
    # the n-grams at the end of the order are the family's common ones; the member with the most of them stands for it
    typical = members.groupBy("family").agg(F.count("*").alias("members"), F.max_by(F.struct("id", "n", "shared"), F.struct(F.size("shared"), "id")).alias("typical"))
    both = F.size(F.array_intersect("shared", "typical.shared"))
    near = linked(both, F.col("n"), F.col("typical.n"))
    path = run_dir(sets.sparkSession, "near-typical")
    members.join(typical, "family").select("family", "members", "id", "n", "shared", F.col("typical.id").alias("typical"), near.alias("near")).write.parquet(path)
    members = sets.sparkSession.read.parquet(path)
    stars = members.where("near and id <> typical").select(F.col("id").alias("a"), F.col("typical").alias("b"))

    open_families = members.where("not near").groupBy("family").agg(F.count("*").alias("asking"))
    rest = members.join(open_families, "family")
    total = rest.count()
    pools = -(-total // pool) or 1
    parts, asking_parts = F.ceil(F.col("members") / pool).cast("int"), F.ceil(F.col("asking") / pool).cast("int")
    own = F.when(parts > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(pools)).cast(sets.schema["id"].dataType))
    dealt = rest.select("id", "n", "shared", "near", own.alias("pool"), (parts > 1).alias("large"), parts.alias("parts"), asking_parts.alias("asking_parts"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    indexed = dealt.select("pool", "large", part("parts").alias("i"), F.explode(numbers("asking_parts")).alias("j"), "id", "n", "shared", F.lit(True).alias("indexed"), F.lit(False).alias("query"))
    queries = dealt.where("not near").select("pool", "large", F.explode(numbers("parts")).alias("i"), part("asking_parts").alias("j"), "id", "n", "shared", F.lit(False).alias("indexed"), F.lit(True).alias("query"))
    kind = sets.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    arrow = to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        found = search_pool(table)
        return pa.table([pa.array([x[k] for x in found], arrow.field(k).type) for k in (0, 1)], schema=arrow)

    return stars.unionAll(indexed.unionAll(queries).groupBy("pool", "large", "i", "j").applyInArrow(run, schema))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch_docs: int = BATCH_DOCS, pool: int = POOL) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Documents are linked when the Jaccard similarity of their sets of
    five-word n-grams (A-Z in lower case) is 0.8 or more; ``component_id`` is
    the smallest id that links lead to.  A text of fewer words is one n-gram.
    NULL, empty and blank texts have none and are linked with nothing.  Rows
    that share an id share its component.  Ids are numbers or strings; NULL
    ids take no part in links between different texts.
    """
    path = run_dir(docs.sparkSession, "ngram-sets")
    ngram_sets(docs, id_col, text_col, batch_docs).write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    held = sets.where("n > 0 and digest is not null").withColumn("id", F.array_min("docs")).where("id is not null")
    equal = held.groupBy("digest").agg(F.min("id").alias("first"))
    copies = held.select("digest", F.explode("docs").alias("a")).join(equal, "digest").select("a", F.col("first").alias("b")).where("a <> b")
    distinct = held.where("shared is not null").join(equal, "digest").where("id = first").dropDuplicates(["digest"]).select("id", "n", "shared")
    found = components(links(distinct, pool).unionAll(copies))
    rows = sets.select(F.explode("docs").alias("id"), F.col("n").alias("n_shingles"))
    joined = rows.join(found.withColumnRenamed("node", "id"), "id", "left")
    return joined.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
