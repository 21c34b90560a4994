"""Named queries that run the operators and jobs against a directory of the bank's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
scratch directory under ``spark.checkpoint.dir`` and return the written data. To keep the output,
call the underlying job with a path.

The companion ``<module>_sql`` modules provide reference implementations in plain DuckDB SQL, which
the tests compare the query results against.
"""
