"""Named queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also write tables accept an `output_dir`; if it is omitted, tables go to temporary storage
that lasts for the lifetime of the process. Each `_sql` module is an independent DuckDB SQL reference
implementation that defines the expected results of the corresponding Spark module.
"""
