"""tradeloom: trade analytics and data-quality jobs on Apache Spark.

Loads drifting trade files and price polls, values every trade at the nearest
price in time, marks portfolios to market, grades each batch with quality checks
and column constraints, repairs the faults that are safe to repair, and keeps an
audit trail with monitoring reports.  Every job is a DataFrame function, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
