"""Stateful operators for Structured Streaming.

All operators use the broker-assigned ``arrival_time`` as their clock, which determines which
rows are late and when timers fire. Because it is part of the data, results don't depend on
batch sizes or restarts, and replaying an archive reproduces the live job's output.
"""
