"""Structured Streaming jobs: the live snapshot, the tick archive, quarantine
and the dashboard feeds kept current from the tick stream."""
