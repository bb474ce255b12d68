"""Tallyhouse: load, version, reconcile and analyse a warehouse of financial transactions."""

__version__ = "0.1.0"
