"""logrefinery: Spark-native landing and refinement of application event logs.

The library reads a drop of gzip JSON-lines files and a stream of terminal log
messages, sets malformed records aside, resolves each record's event time and
lands all-text Parquet partitioned by event minute.  From the landed text it
counts exact duplicates per client day, keeps the first received copy of each
screen event, reconciles session stops with screen views and builds a typed
screen-activity table partitioned by day.

Every transform is a ``DataFrame -> DataFrame`` function built from built-in
Spark SQL expressions, so batch jobs and Structured Streaming queries share the
same code and Catalyst plans the work.
"""

__all__ = ["config"]
