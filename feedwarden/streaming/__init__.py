"""Incremental validation of a release as it arrives, using Structured Streaming."""
