"""Structured Streaming jobs that keep the delay results current as monthly
loads, corrections, archives and forecast requests arrive."""
