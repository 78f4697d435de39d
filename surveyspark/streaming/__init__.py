"""Structured Streaming jobs over arriving release rows and fetch attempts.

Every job keeps its progress and state in a checkpoint folder, so a restart
resumes without losing or double-counting rows. Sinks are change logs: each
micro-batch writes the rows it changed into a folder named by its batch id
(overwritten when a batch is replayed), and the current table is the latest
row per key across batches.
"""
