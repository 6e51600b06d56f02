"""Structured Streaming implementations of the warehouse jobs.

Each job takes a streaming DataFrame and returns its unstarted flows in dependency order, to be run by
``runner.run_available_now`` or ``runner.start_streams``. No job uses a watermark, because late rows must
never be dropped. All sinks are idempotent per micro-batch, so a restart neither loses nor duplicates data.
"""
