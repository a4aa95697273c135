"""quarry: batch and streaming analytics over raw record files on Apache Spark.

The package reads raw text records (fixed-width weather observations,
comma-separated payroll files, free text, small compressed files and
SequenceFiles) into typed DataFrames and offers composable operators and
ready-made jobs on top of them:

* ``quarry.sources``   - readers and writers (lines, whole files, delimited
  fields, SequenceFiles, tab-separated reports, small-file compaction).
* ``quarry.functions`` - column expressions: fixed-width weather fields,
  tokens, hire dates, delimited fields and codec decoding.
* ``quarry.operators`` - DataFrame-to-DataFrame operators (weather, payroll,
  text, relational helpers, sketches, hierarchy walks, models).
* ``quarry.plans``     - path-to-path batch jobs and named queries.
* ``quarry.streaming`` - Structured Streaming and incremental variants.
"""

__version__ = "0.1.0"
