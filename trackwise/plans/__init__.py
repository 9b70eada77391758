"""Jobs over stored tables.

``reports`` holds one function per derived table or report, each taking a
``SparkSession`` and the folder of the stored tables and returning a lazy
DataFrame.  ``jobs`` holds the entry points that write tables: the sync, the
daily aggregation, the weekly digest and the full refresh.
"""
