"""storecast: sales, customer and weather analytics on Spark.

The package loads sales extract files, customer API records and weather
lookup responses into typed tables, validates and upserts them batch by
batch, and reports on sales joined to customers and to the weather at each
customer's location.  Every job is a Spark DataFrame plan: functions take
DataFrames (or a session and a table folder) and return DataFrames, so
Catalyst can prune, push down and plan the shuffles.

Layout:

* ``sources``   -- reading the tables, CSV extracts, JSON payloads, lookups and JDBC.
* ``functions`` -- column expressions: measures, temperature bands, time, geo, text.
* ``operators`` -- reusable DataFrame operators: upserts, validation, joins,
  latest-row selection, connected components.
* ``plans``     -- the named reports and jobs built from the operators.
* ``streaming`` -- restartable Structured Streaming versions of the loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
