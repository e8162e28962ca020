"""Incremental ingestion with Structured Streaming.

Landed rows or raw members are read as a file stream; every micro-batch is
processed by ``foreachBatch`` and written into per-batch folders
(``<table>/epoch=<batch id>``) under the job's output folder.  A replayed batch
overwrites exactly its own folder, and the stream's checkpoint records which
input files each batch read, so a stop and restart neither loses nor repeats
rows.
"""
