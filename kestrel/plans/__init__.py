"""Named jobs over a folder of tables.

Each job takes ``(spark, data_dir)`` plus keyword options and returns a
DataFrame. Jobs that persist results (processed files, models, metric
histories, stream sinks) write below ``kestrel.session.shared_dir`` unless
given explicit paths, and return what they wrote, read back.
"""
