"""Runnable jobs: each reads the stored tables from a folder and returns or
writes its result. These are the entry points a scheduler or notebook calls."""
