"""What customers' purchases say about them: RFM scores and subcategories bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money, sqltext, text
from tillroll.operators import ordering
from tillroll.session import checkpointed

SCORES = 5
MEASURES = ["recency", "frequency", "monetary"]


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for each buying customer's latest sale, number of sales and revenue.

    A score tells which fifth of all customers have a strictly lower value, so equal values score
    alike. Only the values that stand at the borders of the fifths matter. They are read off one
    distributed sort of all three measures, and each customer is compared with them.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    values = money.with_revenue(sales.where("customer_id is not null")).groupBy("customer_id").agg(
        F.timestamp_diff("MICROSECOND", epoch, F.max("sale_ts")).cast("decimal(38,2)").alias("recency"),
        F.count(F.lit(1)).cast("decimal(38,2)").alias("frequency"),
        F.sum("revenue").cast("decimal(38,2)").alias("monetary"))
    long = values.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("measure"), F.col(m).alias("value")) for i, m in enumerate(MEASURES)])).alias("m"))
    placed = ordering.number_rows(long.select("customer_id", "m.*"), [
        F.col(c).asc() for c in ("measure", "value", "customer_id")])
    total = placed.agg((F.count(F.lit(1)) / len(MEASURES)).cast("long").alias("n"))
    # The s-th border is the smallest value with at least s fifths of the customers up to it.
    borders = total.select(F.explode(F.array(*[
        F.col("n") * i + F.ceil(F.col("n") * s / SCORES)
        for i in range(len(MEASURES)) for s in range(1, SCORES)])).alias("position"))
    borders = placed.join(F.broadcast(borders), "position").groupBy().agg(*[
        F.collect_list(F.when(F.col("measure") == i, F.col("value"))).alias(f"_{m}")
        for i, m in enumerate(MEASURES)])

    def score(measure: str) -> Column:
        return F.size(F.filter(f"_{measure}", lambda border: border < F.col(measure))) + 1

    return values.join(F.broadcast(borders)).select(
        "customer_id", *[score(m).cast("int").alias(f"{m}_score") for m in MEASURES])


GROUP = ["category", "sub_category"]


def product_groups(products: DataFrame) -> DataFrame:
    """``product_id`` and its category and subcategory as most products of that pair spell them."""
    keyed = text.with_keys(products.where("sub_category is not null"), *GROUP)
    keys = [text.key_name(c) for c in GROUP]
    shown = keyed.groupBy(*keys).agg(*[text.shown(c).alias(c) for c in GROUP])
    return keyed.select("product_id", *keys).join(shown, keys).select("product_id", *GROUP)


def cross_sell_subcategories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How many customers bought from both of two subcategories, against what chance would give.

    Sales are first reduced to one row per customer and subcategory, so a key account weighs no
    more than others. A customer's subcategories are then paired; there are only as many as the
    catalog has.
    """
    bought = sales.where("customer_id is not null").select("customer_id", "product_id").join(
        F.broadcast(product_groups(products)), "product_id") \
        .select("customer_id", F.struct(*GROUP).alias("g")).distinct()
    sets = bought.groupBy("customer_id").agg(F.collect_set("g").alias("groups"))
    # A group paired with itself counts its customers, and an empty pair counts all of them.
    pairs = sets.select(F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast(bought.schema["g"].dataType).alias("a"),
                         F.lit(None).cast(bought.schema["g"].dataType).alias("b"))),
        F.flatten(F.transform("groups", lambda a: F.transform(
            F.filter("groups", lambda b: a <= b), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    )).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    pairs = checkpointed(pairs)
    single = pairs.where("a = b")
    total = pairs.where("a is null").select(F.col("n").alias("customers"))
    return pairs.where("a <> b").withColumnRenamed("n", "customers_both") \
        .join(single.select("a", F.col("n").alias("customers_a")), "a") \
        .join(single.select("b", F.col("n").alias("customers_b")), "b").join(F.broadcast(total)).select(
        F.col("a.category").alias("category_a"), F.col("a.sub_category").alias("sub_category_a"),
        F.col("b.category").alias("category_b"), F.col("b.sub_category").alias("sub_category_b"),
        "customers_a", "customers_b", "customers_both",
        (F.col("customers_both").cast("double") * F.col("customers")
         / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"))


def _spelled(keys: list[str], columns: list[str], where: str) -> str:
    folded = ", ".join(f"{sqltext.fold(c)} AS k_{c}" for c in columns)
    counts = ", ".join(sqltext.shown_counts(keys, c) for c in columns)
    shown = ", ".join(sqltext.shown(c) for c in columns)
    return f"""k AS (SELECT *, {folded} FROM products WHERE {where}),
w AS (SELECT *, {counts} FROM k),
names AS (SELECT {', '.join(keys)}, {shown} FROM w GROUP BY {', '.join(keys)})"""


# Reference SQL (DuckDB) stating each query's result, for the tests.

REFERENCE_SQL = {
    "customer_rfm_scores": f"""
WITH v AS (SELECT customer_id, max(sale_ts) AS r, count(*) AS f, sum({sqltext.revenue()}) AS m
           FROM sale_history WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER ())::INT AS monetary_score
FROM v""",
    "cross_sell_subcategories": f"""
WITH {_spelled(['k_category', 'k_sub_category'], GROUP, 'sub_category IS NOT NULL')},
b AS (SELECT DISTINCT s.customer_id, n.category AS c, n.sub_category AS u FROM sale_history s
      JOIN k ON s.product_id = k.product_id
      JOIN names n ON k.k_category = n.k_category AND k.k_sub_category = n.k_sub_category
      WHERE s.customer_id IS NOT NULL),
one AS (SELECT c, u, count(*) AS n FROM b GROUP BY c, u),
two AS (SELECT x.c AS c1, x.u AS u1, y.c AS c2, y.u AS u2, count(*) AS n FROM b x
        JOIN b y ON x.customer_id = y.customer_id AND (x.c, x.u) < (y.c, y.u) GROUP BY ALL)
SELECT c1 AS category_a, u1 AS sub_category_a, c2 AS category_b, u2 AS sub_category_b,
       p.n AS customers_a, q.n AS customers_b, two.n AS customers_both,
       two.n::DOUBLE * (SELECT count(DISTINCT customer_id) FROM b) / (p.n::DOUBLE * q.n) AS lift
FROM two JOIN one p ON p.c = c1 AND p.u = u1 JOIN one q ON q.c = c2 AND q.u = u2""",
}
