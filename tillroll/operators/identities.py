"""Customers entered more than once, recognised by their email or by name and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sqltext, text
from tillroll.session import checkpointed


def _match_keys() -> Column:
    """What two records of one customer have in common: the email, or name, city and state."""
    email, *place = [text.fold(F.trim(c)) for c in ("email", "customer_name", "city", "state")]
    named = [c.isNotNull() for c in place]
    return F.array_compact(F.array(F.when(email != "", F.array(email)),
                                   F.when(named[0] & named[1] & named[2], F.array(*place))))


def _least_reachable(links: DataFrame) -> DataFrame:
    """``node, least``: the smallest node that each node of ``links`` (``a, b``) can reach.

    In each round the two ends of a link, and the nodes they point to, take the smaller pointer of
    both; then every node takes the pointer of the node it points to. Long chains therefore shrink by a
    factor each round, and no group of nodes is ever gathered in one place.
    """
    links = checkpointed(links)
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("least", F.col("node"))
    while True:
        found = checkpointed(found)
        ends = links.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").where("x <> y")
        if ends.isEmpty():
            return found
        lower = ends.select(F.explode(F.array("a", "b", "x", "y")).alias("node"), F.least("x", "y").alias("least"))
        lower = checkpointed(found.union(lower).groupBy("node").agg(F.min("least").alias("least")))
        found = lower.toDF("start", "node").join(lower, "node").select("start", "least").toDF("node", "least")


def customer_identities(customers: DataFrame) -> DataFrame:
    """For each customer record the smallest id among the records of the same customer, and how
    many there are.

    Records match if they share the email, or name, city and state, ignoring case, accents and
    outer blanks. Matches chain. A blank or missing email matches nothing, nor does a missing name,
    city or state.
    """
    keyed = customers.select("customer_id", F.explode(_match_keys()).alias("key"))
    first = keyed.groupBy("key").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last"))
    links = keyed.join(first.where("b < _last").drop("_last"), "key").where("customer_id > b").select(
        F.col("customer_id").alias("a"), "b").distinct()
    least = _least_reachable(links).toDF("customer_id", "_least")
    rows = customers.select("customer_id").join(least, "customer_id", "left").select(
        "customer_id", F.coalesce("_least", "customer_id").alias("identity_id"))
    records = rows.groupBy("identity_id").agg(F.count("*").alias("records"))
    return rows.join(records, "identity_id").select("customer_id", "identity_id", "records")


def _sql() -> str:
    email, name, city, state = (sqltext.fold(f"trim({c}, ' ')") for c in ("email", "customer_name", "city", "state"))
    return f"""
WITH RECURSIVE k AS (SELECT customer_id, {email} AS e, {name} AS n, {city} AS c, {state} AS s FROM customers),
m AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY e) AS first FROM k WHERE e <> ''
      UNION SELECT customer_id, min(customer_id) OVER (PARTITION BY n, c, s) FROM k
      WHERE n IS NOT NULL AND c IS NOT NULL AND s IS NOT NULL),
links AS (SELECT customer_id AS a, first AS b FROM m UNION SELECT first, customer_id FROM m),
reach AS (SELECT customer_id, customer_id AS other FROM customers
          UNION SELECT r.customer_id, l.b FROM reach r JOIN links l ON l.a = r.other),
least AS (SELECT customer_id, min(other) AS identity_id, count(*) AS records FROM reach GROUP BY customer_id)
SELECT customer_id, identity_id, records FROM least"""


# Reference SQL (DuckDB) stating the result, for the tests.
REFERENCE_SQL = {"customer_identities": _sql()}
