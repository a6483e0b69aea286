"""Continuous and incremental loading of arriving incident records.

All jobs read a landing folder of incident files as a Structured Streaming
source and record progress in a checkpoint folder, so a stopped job resumes
where it left off. Each micro-batch writes only partitions named after its
batch id (or rewrites partitions it fully recomputes), so replaying a batch
after a failure leaves the tables unchanged.
"""
