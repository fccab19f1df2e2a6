"""Reusable DataFrame operators used by the jobs in ``kestrel.plans``."""
