"""Raw sale feed: redelivery handling, defaults, validation and money derivation.

The feed arrives in bursts (``batch_id``) of a few lines (``line_no``). A
burst may be delivered more than once, as an exact replay or re-sent later
with a new ``received_at``; only its earliest copy counts. All work here is
keyed by ``batch_id``, so one hash shuffle on it serves the de-duplication
and the per-burst verdict alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import money
from tillroll.schemas import AMOUNT, MONEY, RATE

FEED_KEYS = ["batch_id", "line_no"]
REQUIRED = ["sale_ts", "customer_id", "product_id", "rep_id", "quantity", "unit_price",
            "cost_price"]
PARENTS = [("customer_id", "customers"), ("product_id", "products"), ("rep_id", "sales_reps")]

# A feed time must be written exactly as yyyy-MM-dd HH:mm:ss.
_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def feed_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct (batch_id, line_no), taken from its earliest-received copy.

    The earliest copy is the minimum of a struct led by received_at, an
    aggregation: copies are combined on the map side before the shuffle, so
    even a line delivered a huge number of times never gathers all its copies
    in one task. Copies that agree in batch_id, line_no and received_at are
    identical, so the rest of the struct only breaks ties between equal rows.
    """
    rest = [c for c in feed.columns if c not in ("batch_id", "line_no", "received_at")]
    earliest = F.min(F.struct("received_at", *rest)).alias("_first")
    return (feed.groupBy("batch_id", "line_no").agg(earliest)
            .select("batch_id", "line_no", "_first.*")
            .select(*feed.columns))


def parsed_sale_ts(raw: str | Column = "sale_ts") -> Column:
    """The feed's text time as timestamp_ntz; null unless it is a real date and time
    written yyyy-MM-dd HH:mm:ss."""
    c = F.col(raw) if isinstance(raw, str) else raw
    part = [F.regexp_extract(c, _TS_PATTERN, i).cast("int") for i in range(1, 7)]
    ok = c.rlike(_TS_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def with_defaults(lines: DataFrame) -> DataFrame:
    """Fill omitted (null) discount, status and channel with the store's defaults.

    Given values stay as they are, spelling and blanks included; an empty string
    is a value.
    """
    return lines.withColumns({
        "discount": F.coalesce(F.col("discount"), F.lit(0.0)),
        "status": F.coalesce(F.col("status"), F.lit(schemas.SALE_DEFAULTS["status"])),
        "channel": F.coalesce(F.col("channel"), F.lit(schemas.SALE_DEFAULTS["channel"])),
    })


def typed_values(lines: DataFrame) -> DataFrame:
    """Decimal and timestamp forms of a defaulted feed line; null where a value does not fit.

    Prices and discount are taken at the nearest cent; revenue and profit are
    derived exactly from those and rounded per row.
    """
    typed = lines.withColumns({
        "_ts": parsed_sale_ts("sale_ts"),
        "_price": F.col("unit_price").try_cast(MONEY),
        "_cost": F.col("cost_price").try_cast(MONEY),
        "_discount": F.col("discount").try_cast(RATE),
    })
    exact_rev = money.exact_revenue("quantity", "_price", "_discount")
    exact_prof = money.exact_profit("quantity", "_price", "_discount", "_cost")
    return typed.withColumns({
        "_revenue": F.round(exact_rev, 2).try_cast(AMOUNT),
        "_profit": F.round(exact_prof, 2).try_cast(AMOUNT),
    })


def _rule(condition: Column, name: str) -> Column:
    return F.when(condition, F.lit(name))


def column_rules(typed: DataFrame) -> Column:
    """Array of the column rules a typed feed line breaks."""
    rules = [_rule(F.col(c).isNull(), f"null:{c}") for c in REQUIRED]
    rules.append(_rule(F.col("sale_ts").isNotNull() & F.col("_ts").isNull(), "format:sale_ts"))
    rules.append(_rule(F.length("status") > schemas.TEXT_LIMITS["sales"]["status"],
                       "length:status"))
    rules.append(_rule(F.length("channel") > schemas.TEXT_LIMITS["sales"]["channel"],
                       "length:channel"))
    for raw, typed_col in (("unit_price", "_price"), ("cost_price", "_cost"),
                           ("discount", "_discount")):
        rules.append(_rule(F.col(raw).isNotNull() & F.col(typed_col).isNull(),
                           f"overflow:{raw}"))
    revenue_inputs = (F.col("quantity").isNotNull() & F.col("_price").isNotNull()
                      & F.col("_discount").isNotNull())
    rules.append(_rule(revenue_inputs & F.col("_revenue").isNull(), "overflow:revenue"))
    rules.append(_rule(revenue_inputs & F.col("_cost").isNotNull() & F.col("_profit").isNull(),
                       "overflow:profit"))
    return F.array_compact(F.array(*rules))


def with_parent_flags(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Mark, per id column, whether a present id is missing from its dimension."""
    out = lines
    for key, table in PARENTS:
        present = dims[table].select(key).withColumn(f"_known_{key}", F.lit(True))
        out = out.join(present, key, "left")
    return out


def orphan_rules() -> Column:
    return F.array_compact(F.array(*[
        _rule(F.col(key).isNotNull() & F.col(f"_known_{key}").isNull(), f"orphan:{key}")
        for key, _ in PARENTS]))


def feed_violations(feed: DataFrame) -> DataFrame:
    """One row per distinct feed line and column rule it breaks."""
    typed = typed_values(with_defaults(feed_lines(feed)))
    return (typed.select(*FEED_KEYS, F.explode(column_rules(typed)).alias("rule")))


def line_verdicts(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct feed lines with their typed values and every rule each breaks.

    The parents are looked up first, so that those joins move the lines without their typed values.
    """
    typed = typed_values(with_defaults(with_parent_flags(feed_lines(feed), dims)))
    return typed.withColumn("rules", F.concat(column_rules(typed), orphan_rules()))


def rejected_batches(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Bursts with at least one bad line: their line count, bad-line count and rules.

    The rule list is gathered from distinct (batch_id, rule) pairs, so what is
    collected per burst is bounded by the number of rule names, however many
    lines the burst holds.
    """
    verdicts = line_verdicts(feed, dims)
    per_batch = verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.size("rules") > 0, 1).otherwise(0)).cast("bigint").alias("bad_lines"))
    rule_sets = (verdicts.select("batch_id", F.explode("rules").alias("rule")).distinct()
                 .groupBy("batch_id").agg(F.array_sort(F.collect_list("rule")).alias("rules")))
    return (per_batch.where(F.col("bad_lines") > 0).join(rule_sets, "batch_id")
            .select("batch_id", "lines", "bad_lines", "rules"))


def orphan_feed_keys(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct feed line and id column naming a missing parent."""
    lines = feed_lines(feed).select(*FEED_KEYS, *[k for k, _ in PARENTS])
    parts = []
    for key, table in PARENTS:
        missing = (lines.where(F.col(key).isNotNull())
                   .join(dims[table].select(key), key, "left_anti"))
        parts.append(missing.select(*FEED_KEYS, F.lit(key).alias("key_name"),
                                    F.col(key).alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_lines(feed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Distinct feed lines whose valid sale time is more than ``max_delay_seconds``
    before arrival, with the delay in whole seconds.

    The delay is taken between the two wall-clock times directly, so it does not
    depend on the session time zone or its daylight-saving changes.
    """
    lines = feed_lines(feed).withColumn("_ts", parsed_sale_ts("sale_ts"))
    delay = F.timestamp_diff("SECOND", F.col("_ts"), F.col("received_at"))
    return (lines.withColumn("delay_seconds", delay.cast("bigint"))
            .where(F.col("_ts").isNotNull() & (F.col("delay_seconds") > max_delay_seconds))
            .select("batch_id", "line_no", F.col("_ts").alias("sale_ts"), "received_at",
                    "delay_seconds"))


def price_lines(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct feed lines with the current catalog price and cost of their product."""
    lines = feed_lines(feed).select(*FEED_KEYS, "product_id")
    catalog = products.select("product_id", F.col("unit_price").alias("list_price"),
                              F.col("cost_price").alias("list_cost"))
    return lines.join(catalog, "product_id", "left").select(
        *FEED_KEYS, "product_id", "list_price", "list_cost")


def feed_defaults(feed: DataFrame) -> DataFrame:
    """Every feed row, repeats kept, with omitted discount, status and channel filled."""
    return with_defaults(feed).select("batch_id", "line_no", "received_at", "discount",
                                      "status", "channel")


ID_ORDER = ["received_at", "batch_id", "line_no"]

ACCEPTED_COLUMNS = ["batch_id", "line_no", "sale_id", "sale_ts", "customer_id", "product_id",
                    "rep_id", "quantity", "unit_price", "discount", "revenue", "cost_price",
                    "profit", "status", "channel"]


def bad_bursts(verdicts: DataFrame) -> DataFrame:
    """Distinct batch ids with at least one line that breaks a rule."""
    return verdicts.where(F.size("rules") > 0).select("batch_id").distinct()


def accepted_lines(verdicts: DataFrame) -> DataFrame:
    """Lines of bursts in which no line breaks a rule, in their stored form.

    Bursts are rejected through an anti-join with the distinct bad batch ids
    rather than a window per burst, so a burst of any size is never gathered
    into one task.
    """
    clean = verdicts.join(bad_bursts(verdicts), "batch_id", "left_anti")
    return (clean
            .select("batch_id", "line_no", "received_at",
                    F.col("_ts").alias("sale_ts"), "customer_id", "product_id", "rep_id",
                    "quantity", F.col("_price").alias("unit_price"),
                    F.col("_discount").alias("discount"), F.col("_revenue").alias("revenue"),
                    F.col("_cost").alias("cost_price"), F.col("_profit").alias("profit"),
                    "status", "channel"))


def rejected_rules(verdicts: DataFrame) -> DataFrame:
    """One row per line and broken rule of every rejected burst."""
    return (verdicts.where(F.size("rules") > 0)
            .select("batch_id", "line_no", "received_at", F.explode("rules").alias("rule")))


def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Feed lines delivered more than once: copies, distinct arrivals and the first one."""
    return (feed.groupBy(*FEED_KEYS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("received_at").alias("arrivals"),
                 F.min("received_at").alias("first_received"))
            .where(F.col("copies") > 1))


# Reference SQL (DuckDB) stating each feed query's result, for the tests.

FEED_LINES_SQL = """
SELECT * EXCLUDE (_copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) AS _copy
  FROM sale_feed) WHERE _copy = 1"""

_TYPED_SQL = f"""
SELECT *,
  CASE WHEN regexp_full_match(sale_ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d')
       THEN try_strptime(sale_ts, '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN abs(round(unit_price, 2)) < 100000000 THEN round(unit_price, 2)::DECIMAL(18,2) END AS p2,
  CASE WHEN abs(round(cost_price, 2)) < 100000000 THEN round(cost_price, 2)::DECIMAL(18,2) END AS c2,
  CASE WHEN abs(round(coalesce(discount, 0), 2)) < 1000
       THEN round(coalesce(discount, 0), 2)::DECIMAL(18,2) END AS d2,
  coalesce(status, 'Completed') AS status_d, coalesce(channel, 'Direct') AS channel_d
FROM ({FEED_LINES_SQL})"""

_RULES_SQL = f"""
SELECT *, round(quantity * p2 * (1 - d2), 2) AS rev2,
       round(quantity * (p2 * (1 - d2) - c2), 2) AS prof2,
  list_filter([
    CASE WHEN sale_ts IS NULL THEN 'null:sale_ts' END,
    CASE WHEN customer_id IS NULL THEN 'null:customer_id' END,
    CASE WHEN product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN rep_id IS NULL THEN 'null:rep_id' END,
    CASE WHEN quantity IS NULL THEN 'null:quantity' END,
    CASE WHEN unit_price IS NULL THEN 'null:unit_price' END,
    CASE WHEN cost_price IS NULL THEN 'null:cost_price' END,
    CASE WHEN sale_ts IS NOT NULL AND ts IS NULL THEN 'format:sale_ts' END,
    CASE WHEN length(status_d) > 20 THEN 'length:status' END,
    CASE WHEN length(channel_d) > 30 THEN 'length:channel' END,
    CASE WHEN unit_price IS NOT NULL AND p2 IS NULL THEN 'overflow:unit_price' END,
    CASE WHEN cost_price IS NOT NULL AND c2 IS NULL THEN 'overflow:cost_price' END,
    CASE WHEN d2 IS NULL THEN 'overflow:discount' END,
    CASE WHEN quantity IS NOT NULL AND p2 IS NOT NULL AND d2 IS NOT NULL
          AND abs(round(quantity * p2 * (1 - d2), 2)) >= 10000000000 THEN 'overflow:revenue' END,
    CASE WHEN quantity IS NOT NULL AND p2 IS NOT NULL AND d2 IS NOT NULL AND c2 IS NOT NULL
          AND abs(round(quantity * (p2 * (1 - d2) - c2), 2)) >= 10000000000
         THEN 'overflow:profit' END
  ], lambda x: x IS NOT NULL) AS col_rules
FROM ({_TYPED_SQL})"""

_VERDICT_SQL = f"""
SELECT *, list_concat(col_rules, list_filter([
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
         THEN 'orphan:customer_id' END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
         THEN 'orphan:product_id' END,
    CASE WHEN rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM sales_reps)
         THEN 'orphan:rep_id' END], lambda x: x IS NOT NULL)) AS rules
FROM ({_RULES_SQL})"""

_IDS_SQL = f"""
SELECT batch_id, line_no, received_at,
       (SELECT coalesce(max(sale_id), 0) FROM sale_history)
       + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS sale_id
FROM ({FEED_LINES_SQL})"""

REFERENCE_SQL = {
    "feed_defaults": """
SELECT batch_id, line_no, received_at, coalesce(discount, 0.0) AS discount,
       coalesce(status, 'Completed') AS status, coalesce(channel, 'Direct') AS channel
FROM sale_feed""",
    "feed_violations": f"""
SELECT batch_id, line_no, unnest(col_rules) AS rule FROM ({_RULES_SQL})""",
    "rejected_batches": f"""
SELECT batch_id, count(*)::BIGINT AS lines,
       sum(CASE WHEN len(rules) > 0 THEN 1 ELSE 0 END)::BIGINT AS bad_lines,
       list_sort(list_distinct(flatten(list(rules)))) AS rules
FROM ({_VERDICT_SQL}) GROUP BY batch_id
HAVING sum(CASE WHEN len(rules) > 0 THEN 1 ELSE 0 END) > 0""",
    "duplicate_feed_lines": """
SELECT batch_id, line_no, count(*)::BIGINT AS copies,
       count(DISTINCT received_at)::BIGINT AS arrivals, min(received_at) AS first_received
FROM sale_feed GROUP BY batch_id, line_no HAVING count(*) > 1""",
    "orphan_feed_keys": f"""
WITH l AS ({FEED_LINES_SQL})
SELECT batch_id, line_no, 'customer_id' AS key_name, customer_id AS key_value FROM l
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT batch_id, line_no, 'product_id', product_id FROM l
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT batch_id, line_no, 'rep_id', rep_id FROM l
WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM sales_reps)""",
    "late_feed_rows": f"""
SELECT batch_id, line_no, ts AS sale_ts, received_at,
       (epoch(received_at) - epoch(ts))::BIGINT AS delay_seconds
FROM ({_TYPED_SQL}) WHERE ts IS NOT NULL AND epoch(received_at) - epoch(ts) > 3600""",
    "price_feed_lines": f"""
SELECT l.batch_id, l.line_no, l.product_id, p.unit_price AS list_price,
       p.cost_price AS list_cost
FROM ({FEED_LINES_SQL}) l LEFT JOIN products p ON l.product_id = p.product_id""",
    "assign_sale_ids": _IDS_SQL,
    "ingest_sale_batches": f"""
WITH v AS ({_VERDICT_SQL}),
ok AS (SELECT * FROM v WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE len(rules) > 0))
SELECT batch_id, line_no,
       (SELECT coalesce(max(sale_id), 0) FROM sale_history)
       + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS sale_id,
       ts AS sale_ts, customer_id, product_id, rep_id, quantity,
       p2::DECIMAL(10,2) AS unit_price, d2::DECIMAL(5,2) AS discount,
       rev2::DECIMAL(12,2) AS revenue, c2::DECIMAL(10,2) AS cost_price,
       prof2::DECIMAL(12,2) AS profit, status_d AS status, channel_d AS channel
FROM ok""",
}


def price_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Copy the current catalog price and cost onto sale lines that lack them.

    A left join: lines whose product is not in the catalog keep null prices and
    fail the column rules downstream.
    """
    catalog = products.select("product_id", F.col("unit_price").alias("_list_price"),
                              F.col("cost_price").alias("_list_cost"))
    out = lines.join(catalog, "product_id", "left")
    for column, listed in (("unit_price", "_list_price"), ("cost_price", "_list_cost")):
        out = (out.withColumn(column, F.coalesce(F.col(column), F.col(listed)))
               if column in lines.columns else out.withColumn(column, F.col(listed)))
    return out.drop("_list_price", "_list_cost")
