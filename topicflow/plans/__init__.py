"""Ready-made queries over a folder of feed tables.

Every query is a function ``(spark, root) -> DataFrame`` that reads the Parquet tables
in ``root`` (``feed_messages``, ``stop_word_lines``, ``sentiment_lexicon``, ...) and
returns its result lazily. Where a query's result can be stated in SQL, the module
holds that statement as a constant (DuckDB dialect, over views named like the
tables), which the tests compare against.
"""
