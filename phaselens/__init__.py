"""phaselens: Spark DataFrame analytics over file-system activity-phase logs.

A phase is a time interval with the set of I/O access patterns and batch jobs that were
active on a parallel file system during it. The library answers distribution, attribution,
ranking, search, data-quality, ingestion and streaming questions about large phase logs with
plain DataFrame plans, so Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
