"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive arbitrarily late or be duplicated, so no job uses a watermark. Final results are
independent of arrival order, batch boundaries and restarts.
"""
