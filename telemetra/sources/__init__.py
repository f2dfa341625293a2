"""Readers for edge log files and message topics, batch and streaming."""
