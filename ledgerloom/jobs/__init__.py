"""Batch jobs. Each writes its results and reports to an output folder and returns that `Store`.

A job's tables are committed atomically on success, so an interrupted job is safe to rerun.
"""
