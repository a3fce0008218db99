"""Territory analytics and field-visit planning on Spark.

The package turns a table of geolocated prospects into walking plans:
known accounts are removed, every row gets a zone, each start point takes
the zone of its nearest prospect and a greedy, time-limited round trip is
planned from it.  Around that core sit file sources and sinks (CSV,
Parquet, workbooks), data-quality reports, table preparation for models,
Spark MLlib models and their metrics, and a streaming form of zoning.

Every operator is a function from DataFrames to DataFrames; the jobs in
``fieldwalk.plans`` wire them to tables stored in one folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
