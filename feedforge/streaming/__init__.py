"""Structured Streaming loads and monitors over arriving feed files.

Every query is checkpointed, so a stop and restart resumes where it left off; sinks
write one folder per micro-batch id, of which readers take the newest committed version, so
a replayed batch does not add rows. ``run_until_caught_up`` uses the available-now
trigger for scheduled loads.
"""
