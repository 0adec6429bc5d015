"""Named analyses over the tables in a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write their own tables also
take an ``output_dir``; see :class:`scorewright.Run`. Each ``_sql`` module is an independent DuckDB
reference implementation of the matching module, which the tests compare results against.
"""
