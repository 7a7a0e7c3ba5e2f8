"""Structured Streaming jobs that keep tables up to date as files and changes arrive.

Each job monitors a folder. It processes the available data and stops, or runs continuously if given an
``interval``. Without a folder, it replays the exported feed. Each job returns the table it maintains,
whose contents are unaffected by batch boundaries, duplicate rows or restarts.
"""
