"""kestrel: a PySpark engine for retail pricing data.

It ingests raw store uploads and request logs, cleans, validates and profiles
tables, encodes and scales features, trains and applies random-forest demand
models, prices requests in bulk, caps call frequency per client and watches
model predictions for drift -- as DataFrame, MLlib and Structured Streaming
operators that run unchanged from a laptop to a large cluster.

Layout:

- ``kestrel.functions``: column expressions (missing values, JSON coercion).
- ``kestrel.sources``: table, CSV and upload readers and writers.
- ``kestrel.operators``: DataFrame -> DataFrame building blocks.
- ``kestrel.plans``: named jobs over a folder of tables, taking ``(spark, data_dir)``.
- ``kestrel.streaming``: the streaming forms of the jobs.
"""

__version__ = "0.1.0"
