"""Job entry points: functions that take ``(spark, data_dir)`` and run on a dataset directory.

See ``starmart.sources.dataset`` for the layout. The directory is read-only: jobs that write use
scratch space, work on a copy of any data they modify, and read their result back from that output.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the equivalent
DuckDB query over the dataset's tables. The tests compare the two results.
"""
