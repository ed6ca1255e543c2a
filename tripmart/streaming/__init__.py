"""Structured Streaming versions of the warehouse steps.

Trip files arrive continuously; each job here reads them with a file stream
source and keeps its output exactly-once across stops and restarts: appends go
through Spark's file sink (its commit log names the files of every batch) or
through ``foreachBatch`` writes keyed by the batch id, and table updates are
merges that give the same result when a batch is replayed.
"""
