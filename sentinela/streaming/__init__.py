"""Structured Streaming versions of cleaning, counting and alerting.

Extracts land as files in a folder; the file source reads each new file
once, and every query keeps its progress in a checkpoint folder so a stop
and restart neither loses nor repeats a row.  No watermark drops late rows:
a row received months after its week still updates that week, since the
keyed state is bounded by units times weeks, not by the row volume.
"""
