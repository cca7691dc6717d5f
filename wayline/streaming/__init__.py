"""Structured Streaming jobs built from the batch operators.

Stateful results are kept as changelog tables: every trigger writes the rows it changed into its own folder
``batch=<id>`` (overwritten if the trigger is retried), so replays after a failure are harmless, and the
current state is the last row per key. Streams run with any trigger; ``availableNow`` drains what is there.
"""
