"""The reports, as functions from DataFrames to a DataFrame.

Every report also has a ``<name>_from_folder(spark, folder)`` form that loads
its input tables from a folder of Parquet files.
"""
