"""Give documents what a corpus-wide table knows about their words, without broadcasting that table.

Documents are dealt into batches of bounded size.  Each batch asks once for
every distinct word it holds; the answers come back to the batch and are used
there in memory.  A frequent word is asked for once per batch, not once per
occurrence, and what one task holds does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.texts import quoted

#: Documents of a batch, on average.
BATCH_DOCS = 4_096


def deal(docs: DataFrame, text_col: str, carry: list[str], batch_docs: int = BATCH_DOCS) -> DataFrame:
    """``docs`` as (batch, the columns of ``carry``, body), each batch within one partition.

    ``carry`` must hold a column that tells documents apart; a document's
    batch is a hash of all its carried columns and its text.
    """
    batches = -(-docs.count() // batch_docs) or 1
    columns = [F.col(quoted(c)) for c in carry]
    body = F.col(quoted(text_col)).cast("string").cast("binary")
    hashed = F.pmod(F.xxhash64(*columns, body), F.lit(batches)).cast("int")
    return docs.select(hashed.alias("batch"), *columns, body.alias("text body")).repartition("batch")


def ask(dealt: DataFrame, words: Callable[[pa.Table], tuple[list, dict[str, list]]], word_type: str, extra: str = "") -> DataFrame:
    """One row (batch, place, word, ...) for every distinct word of each batch.

    ``words`` gets a batch's rows and returns its distinct words, in an order
    that it repeats when called again, and further columns as ``extra`` (DDL)
    declares; ``place`` is the position in that order.
    """
    schema = T.StructType.fromDDL(f"batch int, place int, word {word_type}" + (f", {extra}" if extra else ""))
    arrow = to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        found, more = words(table)
        batch = table.column("batch")[0].as_py()
        columns = {"batch": [batch] * len(found), "place": range(len(found)), "word": found, **more}
        return pa.table({k: pa.array(v, arrow.field(k).type) for k, v in columns.items()}, arrow)

    return dealt.groupBy("batch").applyInArrow(run, schema)


def answer(dealt: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """Apply ``use`` to each batch's rows and the answers (batch, place, ...) to its questions."""
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(use, schema)
