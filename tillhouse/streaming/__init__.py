"""Structured Streaming jobs. None uses a watermark, because late sales must never be dropped."""
