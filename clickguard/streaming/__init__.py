"""Structured Streaming versions of the detectors.

Every stream keeps a checkpoint and writes each micro-batch's output to its own
``batch_id=<n>`` folder with overwrite, so a replayed batch replaces what it
wrote before and never duplicates rows. Tables are resolved on read.
"""
