"""Structured Streaming versions of the protocol reports.

Every job reads its tables as file streams with declared schemas and keeps
its progress in a checkpoint folder.  ``foreachBatch`` stores the batch's new
events once (anti-joined by key against the stored partitions of the dates
the batch touches), recomputes only the days the batch touched from what is
stored, and appends those rows to an upsert log where the newest row per key
wins.  Late rows therefore still count, repeats count once, and a batch
replayed after a restart changes nothing.
"""
