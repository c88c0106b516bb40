"""Jobs over the box-office tables: one function per report or pipeline step.

Each job takes a session and the folder holding the input tables
(``boxoffice_feed``, ``fetch_log``, ``movie_info``, ``areas``,
``published_merged``, one ``<name>.parquet`` each) and returns a DataFrame.
Jobs that publish tables write them under a fresh folder inside the
session's shared checkpoint folder and return what they stored.  Where a
job's result can be stated in plain SQL, the module holds that SQL as a
constant beside it; the test suite runs it on DuckDB against the same
tables and compares.
"""
