"""Helpers that build source tables and compare results."""
