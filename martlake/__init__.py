"""martlake: an e-commerce analytics warehouse built on Spark DataFrames.

Raw order-system exports land as all-text tables; typed staging projections,
a star schema with deterministic surrogate keys, reports, data-quality checks,
order-event ingestion with Structured Streaming and a set of analytical and
learning jobs are all composed from Spark's built-in operators.
"""

__version__ = "0.1.0"
