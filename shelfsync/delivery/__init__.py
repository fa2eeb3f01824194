"""Deliver planned changes to the target and record which ones it confirmed."""
