"""Find near-duplicate documents with a chosen-path join on sets of word n-grams.

Every set is sketched by the smallest of its n-gram hashes under random orders
(its minwise tokens); two sets agree on each with a probability equal to their
Jaccard similarity.  Trees and stars use 64 whole tokens.  A signature with one
byte of each of 256 tokens tells more closely how similar two sets are.

1. A tree deals the sets into nodes by one minwise token.  Ten independent
   trees start from different tokens, so that two linked sets share a node of
   at least one tree almost surely (missing all has odds of 1 in 10 million).
2. In every node all sets are compared with its most typical one.  The links
   found so connect most groups of copies; a node whose sets are all connected
   needs no more work.
3. Nodes with many sets outside their largest group branch by two further
   minwise tokens each, again and again.  In the others these few sets are
   compared with all, block by block.
4. Sketches only propose pairs.  Links are confirmed on the full sets, pair by
   pair, or block by block where a group of copies would make too many pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.components import components
from tillroll.llm.texts import SLICE, lower_words, quoted
from tillroll.session import run_dir

NGRAM = 4
PERCENT = 80

#: Minwise tokens of a sketch; two sets with a similarity of 0.8 share fewer than NEAR once in 8,000 times.
SKETCH, NEAR = 64, 40

#: Bytes of a signature; two sets with a similarity of 0.8 share fewer than ALIKE once in 8,000 times.
SIGNATURE, ALIKE = 256, 181

#: Independent trees, and tokens that a node branches by.
TREES, BRANCHES = 10, 2

#: Nodes with more sets than this are compared with their most typical one, others with any.
CROWDED = 128

#: Sets outside the largest component of a node that is compared exhaustively, and levels after which others are, too.
LEAF, LEVELS = 1_024, 8

#: Rows of small nodes that a task compares at a time, on average.
LEAF_ROWS = 20_000

_draw = np.random.default_rng(12)
FACTORS = _draw.integers(0, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 1 << 63, SIGNATURE, np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of all n-grams; a shorter text is one n-gram, one without words none."""
    words = lower_words(text)
    width = min(NGRAM, len(words))
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    mixed = np.full(len(words) - width + 1 if words else 0, width, np.uint64)
    for i in range(width):
        mixed = (mixed + hashes[i : i + len(mixed)]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minwise(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The smallest hash of a set under each order: 32 bits of the first ones, and a byte of all."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 256):
        orders = found[at : at + 256, None] * FACTORS
        orders += SHIFTS
        orders ^= orders >> np.uint64(32)
        np.minimum(least, orders.min(axis=0), out=least)
    return (least[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32), least.astype(np.uint8).tobytes()


def map_sets(docs: DataFrame, columns: str, of: Callable[[np.ndarray], tuple]) -> DataFrame:
    """(id, further columns) from the set of n-grams of every row (id, body)."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = zip(*(of(shingles(text.as_py())) for text in part.column(1)), strict=True)
                arrays = [pa.array(list(c), f.type) for c, f in zip(found, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], schema=arrow)

    return docs.mapInArrow(run, schema)


def digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found, digest_size=16).digest()


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that Spark knows their size."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(digest, id, grams) of the sets whose digests are ``wanted``.

    They are made again from the texts of the documents in question, which
    takes less room than keeping the full sets of all documents.
    """
    needed = saved(sets.join(wanted.distinct(), "digest", "left_semi").select("id"), "proposed-ids")
    full = map_sets(docs.join(needed, "id", "left_semi"), "digest binary, grams array<bigint>", lambda x: (digest(x), x.view(np.int64)))
    return saved(full.groupBy("digest").agg(F.min("id").alias("id"), F.first("grams").alias("grams")), "proposed-sets")


def linked(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Ids (a, b) of the pairs (a, b) of digests whose full sets are similar enough."""
    side = lambda x: full.select(F.col("digest").alias(x), F.col("id").alias(f"id_{x}"), F.col("grams").alias(f"grams_{x}"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    alike = 100 * both >= PERCENT * (F.size("grams_a") + F.size("grams_b") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids (a, b) of the pairs (a, b) of digests whose full sets are similar enough."""
    asked = saved(pairs.select("a", "b").distinct(), "proposed-pairs")
    return linked(asked, full_sets(asked.select(F.explode(F.array("a", "b")).alias("digest")), sets, docs))


def merge_groups(group: np.ndarray, grams: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the ``group`` numbers of sets as all links between them would, fewer than there are sets.

    ``grams`` holds the n-grams of one set after another, ``size`` their
    numbers.  Sets of the largest group are only compared with others.
    """
    group, links = group.copy(), []
    code = np.unique(grams, return_inverse=True)[1]
    ends = np.cumsum(size)
    held = np.zeros(len(code), bool)
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        own = code[ends[i] - size[i] : ends[i]]
        held[own] = True
        both = np.add.reduceat(held[code], ends - size, dtype=np.int64)
        held[own] = False
        for j in np.flatnonzero((100 * both >= PERCENT * (size + size[i] - both)) & (group != group[i])):
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def confirm_blocks(proposed: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids (a, b) of links that connect what all links among the rows of ``compare_leaves`` would."""
    proposed = saved(proposed, "proposed-links")
    pairs = proposed.where("b is not null").select("a", "b").distinct()
    full = full_sets(proposed.select(F.explode(F.array("a", "b")).alias("digest")).where("digest is not null"), sets, docs)
    members = proposed.where("b is null").select("leaf", "component", F.col("a").alias("digest")).join(full, "digest")
    schema = T.StructType([T.StructField(x, full.schema["id"].dataType) for x in "ab"])

    def run(table: pa.Table) -> pa.Table:
        group = np.unique(table.column("component").to_numpy(zero_copy_only=False), return_inverse=True)[1]
        grams = table.column("grams").combine_chunks()
        links = merge_groups(group, grams.flatten().to_numpy(), pc.list_value_length(grams).to_numpy().astype(np.int64))
        ids = table.column("id").combine_chunks()
        return pa.table([ids.take(pa.array([link[i] for link in links], pa.int64())) for i in (0, 1)], names=["a", "b"])

    return linked(pairs, full).unionAll(members.groupBy("leaf").applyInArrow(run, schema))


def stars(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the one that stands for its node, where their sketches are near.

    In large nodes that is the most typical set, whose minwise tokens are the
    most common among the sets there: copies of one text are all closer to it
    than to each other.
    """
    crowded = nodes.groupBy("node").agg(F.count("*").alias("sets")).where(F.col("sets") > CROWDED)
    crowd = saved(nodes.join(crowded, "node").select("digest").distinct(), "crowded-sets")
    tokens = sets.join(crowd, "digest").select("digest", F.posexplode("sketch").alias("order", "token"))
    common = tokens.groupBy("order", "token").agg(F.count("*").alias("sets"))
    typical = tokens.join(common, ["order", "token"]).groupBy("digest").agg(F.sum("sets").alias("typical"))
    choice = F.struct(F.coalesce("typical", F.lit(0)), F.xxhash64("node", "digest"))
    centre = nodes.join(typical, "digest", "left").groupBy("node").agg(F.max_by("digest", choice).alias("b"), F.count("*").alias("sets"))
    pairs = nodes.join(centre.where("sets > 1"), "node").where("digest <> b").select(F.col("digest").alias("a"), "b").distinct()
    side = lambda x: sets.select(F.col("digest").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    near = F.size(F.array_intersect("sketch_a", "sketch_b")) >= NEAR
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b")


def compare_leaves(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in the same leaf that have like signatures and are not yet connected.

    A leaf with more pairs than sets in them gives these sets instead, as
    (leaf, component, a), so the rows grow with the sets and not with their square.
    """
    buckets = -(-leaves.count() // LEAF_ROWS) or 1
    schema = T.StructType([*T.StructType.fromDDL("leaf bigint, a binary, b binary").fields, leaves.schema["component"]])
    arrow = to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        node = np.unique(table.column("leaf").to_numpy(), return_inverse=True)[1]
        order = np.argsort(node, kind="stable")
        node, largest = node[order], int(np.bincount(node).max())
        group = np.unique(table.column("component").to_numpy(zero_copy_only=False), return_inverse=True)[1][order]
        signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)[order]
        first, second = [], []
        for gap in range(1, largest):  # each set with the one ``gap`` places on, if that is in the same leaf
            i = np.flatnonzero((node[gap:] == node[:-gap]) & (group[gap:] != group[:-gap]))
            for at in range(0, len(i), 10_000):
                k = i[at : at + 10_000]
                same = np.packbits(signed[k] == signed[k + gap], axis=1).view(np.uint64)
                k = k[np.bitwise_count(same).sum(axis=1) >= ALIKE]
                first.append(k)
                second.append(k + gap)
        first, second = (np.concatenate([np.empty(0, np.int64), *x]) for x in (first, second))
        members = np.unique(np.concatenate([first, second]))
        crowded = np.bincount(node[first], minlength=node[-1] + 1) > np.bincount(node[members], minlength=node[-1] + 1)
        apart, members = ~crowded[node[first]], order[members[crowded[node[members]]]]
        column = lambda name, at: table.column(name).combine_chunks().take(pa.array(at))
        sides = [column("digest", order[x[apart]]) for x in (first, second)]
        none = lambda name, n: pa.nulls(n, arrow.field(name).type)
        pairs = [none("leaf", len(sides[0])), pc.min_element_wise(*sides), pc.max_element_wise(*sides), none("component", len(sides[0]))]
        blocks = [column("leaf", members), column("digest", members), none("b", len(members)), column("component", members)]
        return pa.concat_tables([pa.table(pairs, arrow), pa.table(blocks, arrow)])

    signed = leaves.join(sets.select("digest", "signature"), "digest")
    return signed.withColumn("bucket", F.pmod(F.xxhash64("leaf"), F.lit(buckets))).groupBy("bucket").applyInArrow(run, schema)


def branch(nodes: DataFrame) -> DataFrame:
    """Leaves (leaf, digest, component) of the trees that grow from ``nodes``.

    Nodes whose sets are all connected end there.  So do those where few sets
    are outside the largest component: these few meet the others block by
    block, however many copies a group has.  A node that still has many after
    LEVELS is dealt into blocks, and every pair of blocks is a leaf.
    """
    columns = ("digest", "component", "sketch")
    leaves = None
    for level in range(LEVELS + 1):
        held = nodes.groupBy("node", "component").agg(F.count("*").alias("sets"))
        size = held.groupBy("node").agg(F.sum("sets").alias("sets"), F.max(F.struct("sets", "component")).alias("most"), F.count("*").alias("components"))
        size = size.where("components > 1").select("node", "sets", F.col("most.component").alias("main"), (F.col("sets") - F.col("most.sets")).alias("others"))
        open_nodes = saved(nodes.join(size, "node"), f"tree-level-{level}")
        blocks = F.ceil(F.col("sets") / LEAF).cast("int")
        own = F.array(F.pmod(F.xxhash64("digest"), blocks).cast("int"))
        met = F.when(F.col("component") == F.col("main"), own).otherwise(F.sequence(F.lit(0), blocks - 1))
        few = open_nodes.where(F.col("others") <= LEAF).select("node", *columns, F.explode(met).alias("block"))
        few = few.select(F.xxhash64("node", "block").alias("leaf"), "digest", "component")
        leaves = few if leaves is None else leaves.unionAll(few)
        large = open_nodes.where(F.col("others") > LEAF)
        if large.isEmpty():
            return leaves
        chosen = F.explode(F.transform(F.sequence(F.lit(1), F.lit(BRANCHES)), lambda i: F.pmod(F.xxhash64("node", i), F.lit(SKETCH)).cast("int")))
        nodes = large.select("node", *columns, chosen.alias("token")).select(
            F.xxhash64("node", "token", F.col("sketch")[F.col("token")]).alias("node"), *columns
        )
    blocks = F.ceil(2 * F.col("sets") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("digest"), blocks).cast("int")
    cells = large.select("node", *columns, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return leaves.unionAll(cells.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "digest", "component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Documents are linked when the Jaccard similarity of their sets of
    four-word n-grams (A-Z in lower case) is 0.8 or more; ``component_id`` is
    the smallest id that links lead to, and ``kept`` is true for the document
    with that id.  A text of fewer words is one n-gram.  NULL, empty and blank
    texts have none and are linked with nothing.  Rows that share an id share
    its component.  Ids are numbers or strings; NULL ids take no part in links.
    """
    bodies = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").cast("binary").alias("body"))
    sketch = lambda x: (len(x), digest(x), *minwise(x)) if len(x) else (0, None, None, None)
    stored = saved(map_sets(bodies, "n bigint, digest binary, sketch array<int>, signature binary", sketch), "sketches")
    held = stored.where("n > 0 and id is not null")
    sets = saved(held.groupBy("digest").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("signature").alias("signature")), "distinct-sets")
    copies = held.select("id", "digest").join(sets.select("digest", F.col("id").alias("first")), "digest").where("id <> first")
    copies = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))

    roots = sets.select("digest", F.posexplode(F.slice("sketch", 1, TREES)).alias("tree", "token"))
    roots = roots.select(F.xxhash64("tree", "token").alias("node"), "digest")
    links = saved(confirm(stars(roots, sets), sets, bodies), "links")
    connected = components(links).withColumnRenamed("node", "id")
    known = sets.join(connected, "id", "left").select("digest", "sketch", F.coalesce("component", "id").alias("component"))
    shared = roots.groupBy("node").agg(F.count("*").alias("sets")).where("sets > 1").select("node")
    leaves = branch(roots.join(shared, "node").join(known, "digest"))
    links = links.unionAll(confirm_blocks(compare_leaves(leaves, sets), sets, bodies))

    found = components(links.unionAll(copies)).withColumnRenamed("node", "id")
    joined = stored.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
