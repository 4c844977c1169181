"""Entry points that run each job on a directory of input tables, given ``(spark, data_dir)``.

Jobs that write output use a new scratch directory; call the library with your own paths to keep it.
Where a result can be expressed in SQL, a constant next to the function holds a DuckDB reference
query, written for clarity rather than scale. The tests compare the two results.
"""
