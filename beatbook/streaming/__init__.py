"""Structured Streaming jobs that incrementally update tables from report and change feed files.

Each job takes a streaming DataFrame and an output directory for its tables and checkpoint. By
default it processes all available data and returns the stored result; on restart it resumes from
the checkpoint. Pass a trigger interval as ``every``, such as ``"1 minute"``, to keep it running.

Reports can arrive years late and must still be counted, so no job uses a watermark.
"""
