"""Named jobs: each reads a folder of export tables and returns one result.

Every job function takes ``(spark, root)`` where ``root`` is the folder holding
``exports.parquet``, ``chat_messages.parquet`` and the other datasets, and
returns a lazy DataFrame.
"""
