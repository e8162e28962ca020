"""chatlens: analytics over chat data exports, built on Spark DataFrames.

An account's export is a ZIP of JSON files, one message file per channel plus a
channel index. chatlens reads any number of exports, either as raw ZIP members or
as rows that were already flattened, into one time-zone-aware message table, and
computes activity, message length, character, letter and word statistics over it
per archive, per account (each message counted once across overlapping exports)
or over the whole corpus.

Sub-packages:

* ``sources``   -- table readers and the ZIP archive scan.
* ``functions`` -- Column-level helpers (timestamps, labels, tokens, rounding).
* ``operators`` -- DataFrame -> DataFrame analyses, parameterised by grouping.
* ``plans``     -- named jobs that read a folder of tables and return a result.
* ``streaming`` -- incremental ingestion and counting with Structured Streaming.
"""

__version__ = "0.1.0"
