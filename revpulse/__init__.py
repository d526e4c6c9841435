"""Subscription revenue and account-health analytics on Spark.

Operators are plain functions from DataFrames to a DataFrame (``revpulse.operators``);
``revpulse.sources`` reads and publishes tables, ``revpulse.plans`` composes the
operators into jobs, and ``revpulse.streaming`` keeps selected results current from
streamed inputs.
"""

__version__ = "0.1.0"
