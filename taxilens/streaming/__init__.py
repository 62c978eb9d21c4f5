"""Structured Streaming jobs over delivered files: ingest, demand, earnings, scores, ratings.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes its output so that a replayed micro-batch overwrites exactly what it
wrote before; stopping and restarting therefore neither loses nor repeats
rows.  ``run_available`` drains what has landed and stops, which suits
scheduled runs; the same queries also run continuously with a processing-time
trigger.
"""
