"""Declared schemas and file readers for all inputs."""
