"""topicflow: topic and sentiment analytics over streams of short public posts.

The library is a set of plain DataFrame functions grouped by role:

* ``topicflow.sources``   -- readers and writers (feed tables, archive, keyed stores, messages)
* ``topicflow.functions`` -- Column expressions (JSON decoding, tokens, hours, topic maps)
* ``topicflow.operators`` -- DataFrame -> DataFrame building blocks (posts, text, sentiment,
  topic models, rollups, dashboard aggregates)
* ``topicflow.streaming`` -- Structured Streaming jobs (archive, enrich, rollup, signals)
* ``topicflow.plans``     -- ready-made queries over a folder of feed tables

Everything runs on Spark: no RDDs, no row-at-a-time Python UDFs in the hot path.
"""

__version__ = "0.1.0"
