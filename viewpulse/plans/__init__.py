"""The named jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is the folder holding the stored tables (``view_events``,
``view_messages`` and the ``prior_*`` state), one ``<name>.parquet`` each.
"""
