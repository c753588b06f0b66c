"""Runnable jobs over a folder of feed tables.

Every job takes ``(spark, source_dir)``; jobs that store tables also accept
``store=`` (default: a folder below the session's checkpoint root).
"""
