"""Structured Streaming jobs that keep staged stores current as payloads land."""
