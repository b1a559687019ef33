"""rankeval: evaluate ranked retrieval runs against relevance judgments on Spark.

The library reads TREC-style run and judgment ("qrels") files, repairs and
validates them, scores every system on every topic with precision, average
precision and nDCG, and compares systems and metrics with rank correlations
and paired significance tests.  Every operator is a function from DataFrames
to DataFrames; nothing is collected to the driver except small findings that
an operator raises as an error.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
