"""chorus: trend and sentiment analytics on social posts, built on Spark.

The library follows the trending topics of a place, tags and cleans the posts
that mention them, scores their sentiment against a word-valence table, stores
the scores as a time series and computes the dashboard panels over it.  Every
step is a ``DataFrame -> DataFrame`` function, so the same code serves batch
tables and Structured Streaming micro-batches.

Packages:

* ``chorus.functions`` - column expressions (cleaning, flags, wire formats).
* ``chorus.operators`` - DataFrame operators (ingest, trends, sentiment,
  points, panels, messages).
* ``chorus.sources`` - readers and writers for statuses, message topics and
  the point store.
* ``chorus.plans`` - the jobs and named queries composed from the operators.
* ``chorus.streaming`` - the streaming versions of the jobs and the live
  dashboard panels.
"""

__version__ = "0.1.0"
