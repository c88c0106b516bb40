"""dayroll: daily box-office snapshot pipelines on Spark.

The library reconciles the two partial label feeds of a ranked box-office
list into merged rows, sums measures by label, publishes day-partitioned
Parquet tables idempotently (one day, a range of days, or files as they
arrive) and answers data-quality and reporting questions over the raw feed.

Everything is expressed with the DataFrame API so that Catalyst plans the
scans, shuffles and aggregations; Python runs only where a group-local
algorithm has no built-in equivalent.
"""

from dayroll.spec import BoxOfficeSpec, DEFAULT_SPEC

__all__ = ["BoxOfficeSpec", "DEFAULT_SPEC"]
