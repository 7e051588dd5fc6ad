"""tillroll: retail invoice analytics on Spark.

Flat sales lines, nested invoices and raw invoice messages are turned into
per-invoice summaries and event-time KPIs (orders per minute, net sales,
average transaction size and return rate), in batch and as Structured
Streaming jobs that share the same DataFrame operators.
"""

__version__ = "0.1.0"
