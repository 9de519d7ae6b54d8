"""Built-in jobs for a public agency's raw tables, which also serve as usage examples for the library.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame. Jobs that write tables or files use
a new warehouse or directory under ``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, a DuckDB
reference query follows the job as its specification.
"""
