"""Tick analytics as ``DataFrame -> DataFrame`` functions over all symbols at once."""
