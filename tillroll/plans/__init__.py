"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

A job reads the tables it needs by name (``invoice_lines``,
``invoice_messages``, ``invoice_archive``) from that folder and returns a
DataFrame; nothing is collected.  Reference SQL for DuckDB sits beside the
jobs it checks, as module constants, over views with the same table names.
"""
