"""trackwise: issue-tracker activity analytics on Spark.

Raw issue and pull-request records (JSON text as fetched from a tracker's REST
listings) are ingested into append-only raw tables, typed into curated tables,
and rolled up into backlog, velocity, cycle-time, hotspot and digest tables.
Every transformation is a plain ``DataFrame -> DataFrame`` function; reading
and writing happens only at the edges (``sources``) and in the jobs under
``plans`` and ``streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
