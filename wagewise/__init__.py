"""wagewise: occupational wage and skill tables as Spark DataFrame jobs.

The library turns landed wage and skill spreadsheets into analysis-ready
tables (a raw layer and a curated layer), checks and profiles them, links
wages to skills over the parent/child occupation code hierarchy, and
reports weighted wage comparisons. Every step is a function from
DataFrame to DataFrame, so it composes with ``DataFrame.transform`` and
leaves planning to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
