"""Mine hard negatives by maximum inner product search with length buckets and coordinate pruning.

Vectors are sorted by length and cut into buckets.  Each bucket keeps, for
every coordinate, its directions' values in sorted order.  An anchor that
looks for scores above a threshold needs a direction close enough to its own,
so the values that its largest (focus) coordinates may take form ranges; only
vectors within all of these ranges are scored exactly.  Thresholds rise while
an anchor goes through the buckets, so most of the later ones are skipped or
searched in few places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.texts import quoted
from tillroll.session import run_dir

#: Components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256

#: Positives of an anchor, and negatives of each.
POSITIVES, NEGATIVES = 5, 10

#: A negative scores between these percentages of its positive's score.
BAND = (30, 90)

#: Vectors of a bucket, and components of vectors and of anchors that meet in one task, about.
BUCKET, PART, BLOCK = 2_048, 1 << 20, 1 << 17

#: Focus coordinates of an anchor.
FOCUS = 4

#: Slack that covers rounding in the ranges.
SLACK = 1e-6


class Bucket:
    """Some vectors of similar length, with sorted lists of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = directions.argsort(axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)
        self.rank = self.order.argsort(axis=0)

    def above(self, anchor: np.ndarray, length: float, threshold: float) -> np.ndarray:
        """Positions of all vectors whose inner product with the anchor may reach ``threshold``."""
        if threshold <= 0 or length == 0 or self.longest == 0:
            return np.arange(len(self.ids)) if threshold <= 0 else np.empty(0, np.int64)
        least = threshold / (length * self.longest)  # cosine that even the longest vector needs
        if least > 1 + SLACK:
            return np.empty(0, np.int64)
        least = min(least, 1.0)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        own = anchor[focus] / length
        reach = np.sqrt((1 - least**2) * np.maximum(1 - own**2, 0)) + SLACK
        # a direction at that cosine may take any value up to its own coordinate's bound, beyond it none
        low = np.where(own <= -least, -1 - SLACK, own * least - reach)
        high = np.where(own >= least, 1 + SLACK, own * least + reach)
        first = [int(self.values[:, f].searchsorted(x)) for f, x in zip(focus, low, strict=True)]
        last = [int(self.values[:, f].searchsorted(x, "right")) for f, x in zip(focus, high, strict=True)]
        start = min(range(len(focus)), key=lambda k: last[k] - first[k])
        found = self.order[first[start] : last[start], focus[start]]
        for k, f in enumerate(focus):
            if k != start and last[k] - first[k] < len(self.ids):
                at = self.rank[found, f]
                found = found[(at >= first[k]) & (at < last[k])]
        return found


class Best:
    """The best ``k`` (score, id) so far: higher scores first, ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        if len(scores) > 4 * self.k:
            least = np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[scores >= least], ids[scores >= least]
        top = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[top], ids[top]

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf


def vector_rows(embeddings: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with whole-number components, without rows that lack a part; one row per id."""
    columns = {"id": F.col(quoted(id_col)), "label": F.col(quoted(label_col)), "vector": F.col(quoted(vector_col)).cast("array<double>")}
    rows = embeddings.select(*(c.alias(name) for name, c in columns.items())).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(finite).select("id", "label", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; shorter ones end with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    full = np.zeros((len(lengths), width))
    full[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return full


def best_positives(part: list[Bucket], anchor: dict, vector: np.ndarray, k: int) -> Iterator[tuple[int | None, Best]]:
    """The best others of the anchor's label."""
    best, length = Best(k), float(np.sqrt((vector**2).sum()))
    for bucket in part:
        found = bucket.above(vector, length, best.least)
        found = found[(bucket.labels[found] == anchor["label"]) & (bucket.ids[found] != anchor["id"])]
        best.add(bucket.vectors[found] @ vector, bucket.ids[found])
    yield None, best


def best_negatives(part: list[Bucket], anchor: dict, vector: np.ndarray, k: int) -> Iterator[tuple[int | None, Best]]:
    """For each positive of the anchor, the best others of another label within the positive's band."""
    asked = [(p["id"], BAND[0] * p["score"], BAND[1] * p["score"], Best(k)) for p in anchor["positives"] if p["score"] >= 0]
    length = float(np.sqrt((vector**2).sum()))
    for bucket in part if asked else ():
        found = bucket.above(vector, length, min(max(low / 100, best.least) for _, low, _, best in asked))
        found = found[bucket.labels[found] != anchor["label"]]
        scores = bucket.vectors[found] @ vector
        for _, low, high, best in asked:
            fits = (100 * scores >= low) & (100 * scores <= high) & (scores >= best.least)
            best.add(scores[fits], bucket.ids[found[fits]])
    yield from ((positive, best) for positive, *_, best in asked)


def search(parts: DataFrame, n_parts: int, anchors: DataFrame, n_blocks: int, best: Callable, k: int) -> DataFrame:
    """(anchor, positive, id, score, rank) of the ``k`` rows that ``best`` finds over all parts.

    Every part of the vectors meets every block of anchors in one group, which
    returns no more than each anchor's ``k`` best.
    """
    kind = parts.schema["id"].dataType
    schema = T.StructType([T.StructField(c, kind) for c in ("anchor", "positive", "id")] + [T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = parts.withColumn("block", everywhere(n_blocks)).groupBy("part", "block")
    right = anchors.withColumn("part", everywhere(n_parts)).groupBy("part", "block")

    def run(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        width = max([0, *(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0) for t in (vectors, asking))])
        found: list[tuple] = []
        if vectors.num_rows and asking.num_rows:
            full = matrix(vectors.column("vector"), width)
            order = np.argsort(-(full**2).sum(axis=1), kind="stable")
            ids, labels = (vectors.column(c).to_numpy() for c in ("id", "label"))
            part = [Bucket(ids[i], labels[i], full[i]) for i in np.split(order, range(BUCKET, len(order), BUCKET))]
            for anchor, vector in zip(asking.drop_columns("vector").to_pylist(), matrix(asking.column("vector"), width), strict=True):
                for positive, top in best(part, anchor, vector, k):
                    found += [(anchor["id"], positive, i, int(s)) for i, s in zip(top.ids.tolist(), top.scores.tolist(), strict=True)]
        return pa.table([pa.array([x[c] for x in found], f.type) for c, f in enumerate(arrow)], schema=arrow)

    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return left.cogroup(right).applyInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    embeddings: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    A row's score is its inner product with the anchor, over components
    multiplied by 256 and rounded down; it must stay below 2**46.  Higher
    scores come first, ties by the smaller id.  The rows whose id fulfils
    ``anchors`` (a condition on the column ``id``) are anchors.  An anchor's
    positives are its best other rows of the same label; each gets the best
    rows of other labels that score 30 to 90 percent of what it scores.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors without positives, and
    positives without such rows, are absent.  Rows take no part if their id,
    label, vector or any component is NULL, or a component is not finite.
    Rows that share an id count as one, that with the smallest label and then
    vector.  Shorter vectors count as ending with zeros.  Other columns are
    ignored.  Ids and labels are whole numbers.
    """
    spark = embeddings.sparkSession
    path = run_dir(spark, "vectors-by-length")
    rows = vector_rows(embeddings, id_col, vector_col, label_col)
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    asking = rows.where(anchors)
    size = F.coalesce(F.sum(F.size("vector") + 1), F.lit(0))
    total, asked = rows.agg(size).first()[0], asking.agg(size).first()[0]
    n_blocks = -(-asked // BLOCK) or 1

    path = run_dir(spark, "vector-parts")
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    n_parts = -(-total // PART) or 1
    by_length = rows.withColumn("length", length).repartitionByRange(n_parts, F.desc("length"), "id")
    by_length.select(F.spark_partition_id().alias("part"), "id", "label", "vector").write.parquet(path)
    parts = spark.read.parquet(path)
    tasks = (parts.agg(F.max("part")).first()[0] or 0) + 1
    n_parts = min(n_parts, tasks)
    parts = parts.withColumn("part", F.floor(F.col("part") * n_parts / tasks).cast("int"))  # neighbours together, if there were more tasks

    blocks = asking.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    path = run_dir(spark, "positives")
    search(parts, n_parts, blocks, n_blocks, best_positives, positives).select("anchor", "id", "score").write.parquet(path)
    found = spark.read.parquet(path)
    own = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    hard = search(parts, n_parts, blocks.join(own, "id"), n_blocks, best_negatives, negatives)
    scored = found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return hard.join(scored, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
