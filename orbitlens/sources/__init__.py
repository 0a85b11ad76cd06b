"""Readers of the landed tables and the writers the jobs publish through."""
