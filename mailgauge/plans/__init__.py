"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data also accept an ``output`` directory. If it is omitted, they write to the shared checkpoint
directory, where the data is retained until the application ends.
"""
