"""Hazard analyses implemented as DataFrame transformations."""
