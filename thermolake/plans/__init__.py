"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job has a DataFrame-level core that takes its input tables, and a thin
``(spark, folder, **params)`` wrapper that reads them.
"""
