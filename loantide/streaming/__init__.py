"""Structured Streaming jobs.

Each job takes a warehouse and a streaming DataFrame and returns the started query. With a trigger interval
``every``, such as "10 seconds", it runs until stopped; otherwise it processes the available data and exits.

Late data is never dropped. Results are unaffected by duplicates, arrival order, batch sizes and restarts.
"""
