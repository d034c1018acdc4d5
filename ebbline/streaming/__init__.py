"""Structured Streaming jobs that incrementally update bars, signals, orders and drawdowns."""
