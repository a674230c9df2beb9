"""Incremental jobs on Structured Streaming.

Every job reads its feed as a file stream, keeps its progress (and any state)
in a checkpoint folder, and writes each micro-batch's output into a folder named
by the batch id.  A batch replayed after a failure finds its committed output and
writes nothing again; an interrupted attempt is ignored by readers.  So a restart
neither loses nor double counts rows, and no output is ever deleted.
"""
