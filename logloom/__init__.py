"""logloom: keyed, partitioned event logs processed as Spark DataFrame and streaming jobs.

A stored log is an ordinary Parquet table with the columns
``topic, partition, offset, key, value, ts``. ``partition`` is a data column (the log's
own partition), unrelated to Spark task partitions. Every operator is a
``DataFrame -> DataFrame`` function, so the same code serves batch reads and streams.

Sub-packages:

* ``sources``   -- table readers with explicit schemas; log subscribe / assign / seek.
* ``functions`` -- column expressions: tokenizer, routers, wire codecs, line formats.
* ``operators`` -- relational operators: dedup, numbering, offsets, changelogs, users, surveys.
* ``sinks``     -- log appends, keyed snapshots, quarantines, per-batch outputs.
* ``streaming`` -- Structured Streaming jobs with checkpoints.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
