"""Structured Streaming jobs over the document, activity, customer-change
and lead feeds, and the batch-incremental monthly sales load.

Each stream reads its feed with a declared schema, is checkpointed, and
merges every micro-batch into append-only versioned tables inside
``foreachBatch``; version numbers follow batch ids, so a batch replayed
after a restart finds its version already written and changes nothing.
"""
