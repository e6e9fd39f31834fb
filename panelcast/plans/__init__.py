"""Named queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, the sibling ``<module>_sql.py``
provides a DuckDB reference query, and the tests compare the two.
"""
