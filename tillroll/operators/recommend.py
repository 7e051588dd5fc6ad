"""Products that customers are likely to buy next, learned from what is bought together."""

from __future__ import annotations

from math import ceil, log2

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_all
from tillroll.session import run_dir

#: Few factors and low confidence: baskets are sparse, and much is explained by what everybody buys.
RANK, ALPHA, REGULARIZATION, SEED = 5, 1.0, 0.1, 5


def purchases_until(lines: DataFrame, cutoff: F.Column) -> DataFrame:
    """Distinct (CustomerID, StockCode) that known customers bought up to a time."""
    bought = lines.where((F.col("Quantity") > 0) & F.col("CustomerID").isNotNull() & (F.col("InvoiceDate") <= cutoff))
    return bought.select("CustomerID", "StockCode").distinct()


def recommend_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """(CustomerID, rank, StockCode): the ``k`` products not bought yet that suit each customer best.

    Customers and products get factors that explain who bought what
    (alternating least squares on implicit ratings), so products score high
    for customers whose baskets resemble those they were in.  Customers are
    scored in classes by the number of products they have: a class gets as
    many products as its largest members own and ``k`` more, so that ``k`` new
    ones remain for everybody as long as the catalogue has them.
    """
    spark, path = purchases.sparkSession, run_dir(purchases.sparkSession, "purchases")
    users = rank_all(purchases.groupBy("CustomerID").agg(F.count("*").alias("owned")), [F.asc("CustomerID")])
    items = rank_all(purchases.select("StockCode").distinct(), [F.asc("StockCode")])
    numbered = purchases.join(users, "CustomerID").join(items.withColumnRenamed("rank", "item"), "StockCode")
    numbered.select("CustomerID", "StockCode", "owned", F.col("rank").cast("int").alias("user"), F.col("item").cast("int").alias("item")).write.parquet(path)
    numbered = spark.read.parquet(path)
    largest = numbered.agg(F.max("owned")).first()[0]
    if largest is None:
        return numbered.select("CustomerID", F.lit(0).alias("rank"), "StockCode")

    als = ALS(rank=RANK, implicitPrefs=True, alpha=ALPHA, regParam=REGULARIZATION, seed=SEED, userCol="user", itemCol="item", ratingCol="bought")
    model = als.fit(numbered.select("user", "item", F.lit(1.0).alias("bought")))
    path = run_dir(spark, "recommended")
    for size in range(ceil(log2(largest)) + 1):
        members = numbered.where((F.col("owned") <= 2**size) & (F.col("owned") > 2**size // 2)).select("user").distinct()
        if not members.isEmpty():
            model.recommendForUserSubset(members, 2**size + k).write.mode("append").parquet(path)
    scored = spark.read.parquet(path).select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating")
    new = scored.join(numbered, ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = numbered.select("item", "StockCode").distinct()
    return best.join(names, "item").join(numbered.select("user", "CustomerID").distinct(), "user").select("CustomerID", "rank", "StockCode")
