"""gemline: Spark jobs for the back office of a gemstone trader.

The package rebuilds stock, sales, bid, manufacturing, currency, media,
marketplace-feed, order and audit jobs as Spark DataFrame plans.  Every
operator takes DataFrames and returns a DataFrame; nothing reads the clock or
the network, so a job is a pure function of its input tables and parameters.

Subpackages:

* ``functions`` - column expressions shared by the jobs (exact decimal
  truncation, attribute bags, dates).
* ``sources`` - table readers and feed file writers (CSV, JSON, snapshots).
* ``operators`` - the relational building blocks of each business area.
* ``plans`` - whole jobs with default parameters, callable as
  ``job(spark, root)`` where ``root`` is a folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the polling jobs.
"""

__version__ = "0.1.0"
