"""Product categories, learned from how the titles of a catalogue end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words after which a title says what a thing comes with or is for, no longer what it is.
ADDITIONS = "WITH|FOR|IN|ON|AND"
MOST_WORDS = 3
OTHER = "OTHER"


def title_words(title: str) -> F.Column:
    """The words of a title up to its additions, in upper case; the last one without its plural S."""
    named = F.regexp_replace(F.upper(F.trim(title)), rf"(?<=\S)\s+({ADDITIONS})\s.*$", "")
    return F.split(F.regexp_replace(named, r"(?<=[^\W\d_]{3})(?<!S)S$", ""), r"\s+")


def categorize(catalog: DataFrame, min_products: int = 5, min_share: float = 0.2) -> DataFrame:
    """(StockCode, title, category, products): what each product is by the end of its title.

    A title ends with the thing it names, after colours, patterns and
    materials.  The category is the last word, together with the words before
    it that belong to the name: an ending grows by a word as long as
    ``min_share`` of the products with the shorter ending have the longer one,
    so ``BLUE OWL LUNCH BOX`` is a ``LUNCH BOX`` (many boxes are) but
    ``BLUE OWL PURSE`` a ``PURSE``.  Products without a title and those whose
    category has fewer than ``min_products`` are ``OTHER``.  ``products`` is
    the size of the category.
    """
    words = catalog.select("StockCode", "title", title_words("title").alias("words"))
    last = lambda n: F.when(F.size("words") >= n, F.array_join(F.slice("words", -n, n), " "))
    ends = words.select("StockCode", "title", *(last(n).alias(f"end{n}") for n in range(1, MOST_WORDS + 1)))
    category, grows = F.col("end1"), F.lit(True)
    for n in range(1, MOST_WORDS + 1):
        sizes = ends.where(f"end{n} is not null").groupBy(f"end{n}").agg(F.count("*").alias(f"n{n}"))
        ends = ends.join(sizes, f"end{n}", "left")
        if n > 1:
            grows = grows & F.coalesce((F.col(f"n{n}") >= min_products) & (F.col(f"n{n}") >= min_share * F.col(f"n{n - 1}")), F.lit(False))
            category = F.when(grows, F.col(f"end{n}")).otherwise(category)
    found = ends.select("StockCode", "title", category.alias("category"))
    sizes = found.groupBy("category").agg(F.count("*").alias("n"))
    large = sizes.where((F.col("n") >= min_products) & (F.col("category") != "")).select("category", F.col("category").alias("known"))
    named = found.join(large, "category", "left").select("StockCode", "title", F.coalesce("known", F.lit(OTHER)).alias("category"))
    return named.join(named.groupBy("category").agg(F.count("*").alias("products")), "category").select("StockCode", "title", "category", "products")
