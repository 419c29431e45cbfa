"""zaisan: wealth-management analytics and document search on Apache Spark.

The package is a set of functions that take and return DataFrames:

* ``sources``   read the raw tables under their declared types and land files;
* ``functions`` column expressions shared by many jobs (exact rounding, terms);
* ``operators`` the analytic building blocks (tax, holdings, search, usage ...);
* ``plans``     named jobs that read a folder of tables and return one result;
* ``streaming`` Structured Streaming jobs that keep chunks, indexes and
  usage totals current as data arrives.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
