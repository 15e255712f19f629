"""Structured Streaming jobs that incrementally update warehouse tables.

Sales can arrive over a year late and must still be processed, so no job uses a watermark. The final
table contents are independent of arrival order, micro-batch size and restarts.
"""
