"""duneflow: raw JSON to queryable tables on Apache Spark.

The package turns landed JSON-lines files into typed Parquet tables published in
the Spark catalog, joins them into a wide reporting table, answers sales reports
and ad hoc SQL, and moves queued messages through Structured Streaming into
versioned document tables that can be filtered, aggregated and searched by text.

Layout:

* ``functions`` - column expressions (strict JSON parsing, dates, tokens).
* ``sources``   - reading and writing files: raw zone, Parquet, delimited text.
* ``operators`` - DataFrame to DataFrame transforms (mapping, sales, documents,
  messages, search).
* ``plans``     - whole jobs over a folder of input tables, plus the catalog.
* ``streaming`` - Structured Streaming jobs over the message queue and orders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
