"""Update tables incrementally from streams.

Each table maintenance function takes a streaming DataFrame with the expected schema and returns a stream
writer for the caller to set a trigger on and start. The ``stream_*`` jobs replay a stored table through one of
these writers. Late data is never dropped, so there are no watermarks: long-lived state is stored in
partitioned tables, and each micro-batch reads and writes only the partitions it affects.
"""
