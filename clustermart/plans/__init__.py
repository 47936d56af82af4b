"""The jobs and reports, each a function of a SparkSession and a data folder.

Each job reads the named Parquet tables of the folder it is given and returns
a DataFrame. Where a job's result can be stated in SQL, the SQL sits beside
it as a constant, written for DuckDB over the same tables as views.
"""
