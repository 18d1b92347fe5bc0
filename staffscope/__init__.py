"""staffscope: workforce analytics on Apache Spark.

The package turns HR master data, raw HR exports, performance reviews, pay
history and staged psychometric assessments into cleaned models, marts,
compensation reports, assessment facts and data-quality reports.  Every job is
a function from DataFrames to a DataFrame, so Catalyst plans the whole chain;
reads and writes stay at the edges (``sources`` and the load/stream jobs).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
