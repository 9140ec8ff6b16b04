"""tillroll: sales analytics on Spark.

Ingest and validate sales against product, customer and rep dimensions,
derive revenue and profit in exact decimals, roll them up into daily
summaries, rep performance against monthly targets, dashboard measures,
report datasets and threshold alerts, in batch and as streams.
"""

__version__ = "0.1.0"
