"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each call processes all available files in micro-batches and then returns the current result.
Checkpoints are stored in the target, so the next call reads only new files. No job uses a
watermark, because the accounts must include late data no matter how late it arrives.
"""
