"""Streaming jobs that incrementally update results as logs or events arrive.

Each job takes a streaming DataFrame and an output directory, and returns the started query. The
directory contains both the results and the checkpoint, so restarting a job with the same directory
resumes it. A job triggers every `interval` (such as "1 minute") or, if none is given, processes all
available data and stops.

Late events are never dropped, so state can't be bounded by a watermark. State that grows with
traffic is therefore kept in `Store` tables rather than in executor memory.
"""
