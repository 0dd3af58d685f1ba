"""Prebuilt pipelines that run the library on a directory of crawl tables.

Every public function here takes ``(spark, data_dir)``, reads tables named
``<data_dir>/<table>.parquet`` and returns a DataFrame. Pipelines that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.

Each module has a companion ``<module>_sql`` that defines the expected results in DuckDB SQL. The
SQL is written independently of the Spark code, which never uses it, and the tests compare the two.
"""
