"""Tables updated incrementally from their sources with Structured Streaming.

Duplicates and late data may arrive years after the original, so no watermark would be safe, and a state store would
have to retain every row forever. The stored tables serve as the state instead: a micro-batch reads only the
partitions it affects. Each table commits the batch ID atomically with its rows, so replaying a batch after a
restart is a no-op. A stream whose checkpoint was lost or replaced fails with an error.
"""
