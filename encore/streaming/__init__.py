"""Checkpointed stream runners and exactly-once sinks."""
