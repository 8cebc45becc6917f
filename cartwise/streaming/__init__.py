"""Structured Streaming jobs that keep household, daily, campaign and segment
tables current as purchase lines land.

Each job reads the lines as a stream, lets Spark's state store answer the
"seen before?" questions that exact distinct counts need (stateful
``dropDuplicates``), and merges every micro-batch into a ``VersionedTable``
inside ``foreachBatch``. The stream's checkpoint records which input was
read and holds the state; the table's commit record holds the last merged
batch id, so a batch replayed after a restart is recognised and skipped.
Together they give each line exactly one effect on the tables.
"""
