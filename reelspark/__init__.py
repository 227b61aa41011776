"""reelspark: movie recommendation and request-log analytics as Spark jobs.

The package is split by role:

* ``sources``    reading tables and turning raw text (logs, rating records) into typed tables
* ``functions``  column-expression helpers shared by many jobs (time, text, URLs, genres)
* ``operators``  DataFrame-in, DataFrame-out building blocks (aggregates, ranking, similarity, ...)
* ``plans``      the jobs: each composes operators over the named input tables
* ``streaming``  Structured Streaming versions of the rating-event jobs
"""

__version__ = "0.1.0"
