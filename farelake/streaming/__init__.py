"""Structured Streaming jobs.

These jobs do not use watermarks. Rides can arrive weeks late, and a faulty meter clock can timestamp
a ride years in the future; with a watermark, either case would drop data. Each ``start`` function takes
a trigger interval, ``every``. If it is ``None``, the query processes all available data and stops.
"""
