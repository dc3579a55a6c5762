"""Structured Streaming jobs.

Each job ingests an input table's files as they land and incrementally updates a table in `out_dir`.
By default it stops after processing all available data and returns that table; rerun it to resume.
No job uses a watermark, because late records still affect revenue. Dimension tables are static for
the duration of a run.
"""
