"""Structured Streaming jobs over arriving plan-log and feed files.

Every job reads files with a fixed schema, keeps a checkpoint and can stop
and resume without loss or double application. Sinks written from
``foreachBatch`` overwrite a folder named after the batch id, so a replayed
batch replaces its own output instead of adding to it.
"""
