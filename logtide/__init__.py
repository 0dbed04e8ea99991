"""logtide: web-server access-log processing on Apache Spark.

Reads access-log lines from topics, folders or tables, parses Common and Combined
Log Format into typed columns, sets malformed lines aside, locates each client
address through an IP range join, and writes JSON records or partitioned tables.
The same DataFrame transforms serve batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
