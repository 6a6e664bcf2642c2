"""marketlake: market-event lakehouse jobs on Spark DataFrames and Structured Streaming.

Price ticks and trade executions arrive as broker messages (JSON, or framed Avro
tagged with a schema id).  The library decodes them into bronze tables,
quarantines what cannot be decoded or fails validation, removes duplicates,
builds silver event tables and computes per-symbol window metrics, bars and
daily analytics.  Replay, backfill, upsert and table maintenance jobs keep the
tables repairable.

Layout:

* ``functions`` - column expressions (time parsing, validation rules, frames).
* ``sources``   - table, message-topic and schema-registry readers.
* ``operators`` - DataFrame -> DataFrame transforms, shared by batch and streams.
* ``plans``     - end-to-end batch jobs that read tables by path and write results.
* ``streaming`` - Structured Streaming ingestion and incremental metrics.
"""

__version__ = "0.1.0"
