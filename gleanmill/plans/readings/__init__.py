"""Irregular meter readings from depots: outside temperature ``x`` and power drawn ``y``."""
