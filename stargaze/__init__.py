"""Repository-trend analytics on Spark.

Landed code-hosting search and language responses become daily snapshot
histories that are safe to reload; the histories reduce to the current state
of every repository, are checked for quality, and feed two marts (trending
repositories and language trends) plus the reports built on them.

Everything is expressed with DataFrame, Spark SQL and Structured Streaming
built-ins so that Catalyst plans the work and it scales with the data.
"""

__all__ = ["jobs"]
