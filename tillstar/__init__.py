"""tillstar: dirty point-of-sale extracts to a queryable star schema on Spark.

Modules: ``functions`` (column cleaning), ``operators`` (dedupe, dense keys,
dimensions, lookups, sketches, components), ``sources`` (extract readers,
staging, publishing, JDBC), ``plans`` (cleaning, the star, refresh, reports,
quality, SQL gate), ``streaming`` (delivery-driven refreshes and running
reports) and ``jobs`` (one runnable function per job).
"""

__version__ = "0.1.0"
