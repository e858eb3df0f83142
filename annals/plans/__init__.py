"""Jobs and reports, organized into one package per domain.

A *query* is a function ``(spark, data_dir) -> DataFrame`` that reads an input directory. If its job
writes tables, the query runs the job in a new scratch directory and returns the stored output. Each
package's ``sql`` module provides equivalent DuckDB SQL, and the tests compare the results.
"""
