"""Streaming jobs that keep totals and alerts up to date between recalculations.

Each entry point takes a SparkSession, input and output directories, and ``TriggerOptions``. It
resumes from the checkpoint in the output directory and returns the latest state of its table.

No job sets a watermark, because dropping late rows would itself cause drift. Every row is processed
however late it arrives, and results do not depend on arrival order, batch boundaries or restarts.
"""
