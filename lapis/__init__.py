"""Natural-stone export analytics on Spark.

Landed feed payloads are decoded into bronze tables, cleaned into silver, summed into gold marts
and turned into metrics (market vulnerability, market opportunity, price appreciation) and
dashboard reports. Every step is a function from DataFrames to a lazy DataFrame; the jobs in
``lapis.plans`` read the landed tables, run the steps and publish the results.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
