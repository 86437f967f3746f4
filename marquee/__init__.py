"""marquee: batch and streaming data-quality jobs for a film-industry people feed on Spark.

The library is a set of DataFrame -> DataFrame operators (``marquee.operators``),
readers and writers (``marquee.sources``), column expressions (``marquee.functions``),
end-to-end jobs (``marquee.plans``) and Structured Streaming queries
(``marquee.streaming``). It never creates or stops a SparkSession: every entry point
takes the caller's session.
"""

from marquee.config import PEOPLE, PeopleConfig

__all__ = ["PEOPLE", "PeopleConfig"]
