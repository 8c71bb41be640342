"""dinewell: a PySpark warehouse for restaurant-listing search pages.

It flattens landed JSON search pages into a typed listing table partitioned by
file date, imports and exports tab-separated extracts, maintains a country
dimension and a run log with failure alerts, ingests new landings exactly
once with Structured Streaming, and answers reporting questions over the
listing table.  Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"
