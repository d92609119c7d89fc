"""Distributed execution strategies that do not require a series, key or group to fit in one task."""
