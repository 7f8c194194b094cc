"""runlens: outlier, drift and data-quality analytics for ML experiment-tracker tables on Spark.

Every job is a lazy DataFrame-to-DataFrame transformation built from Spark SQL built-ins, so
Catalyst can prune, push down and plan it for a cluster. Jobs that must write (sinks, catalogs,
streams) take their output folder from the session's ``spark.checkpoint.dir``.
"""

__all__ = ["session"]
