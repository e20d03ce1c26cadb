"""Incremental jobs over bronze tables read as streams.

Each job keeps its progress (offsets and aggregation state) in a folder under the
cluster's checkpoint directory, so a stopped job resumes where it left off: rows are
neither counted twice nor lost.  ``trigger(availableNow=True)`` processes what has
arrived and stops, which suits scheduled runs; the same plans run continuously with a
processing-time trigger.
"""
