"""Structured Streaming forms of the jobs.

Every query keeps its progress in a checkpoint folder and writes through a
sink that is exactly-once across restarts: the file sink's commit log, or a
``foreachBatch`` writer whose output folder is named by batch id, so a
replayed batch overwrites what it wrote before instead of adding to it.
"""
