"""trendlake: batch analytics over daily snapshots of code-repository, ML-model and paper metadata.

Raw JSON landings are validated, turned into typed and deduplicated Silver tables, and
summarised into Gold metric tables, serving facts and dashboard queries, all as DataFrame
functions that run on Spark at any scale.
"""

__version__ = "0.1.0"
