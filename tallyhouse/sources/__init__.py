"""Readers and writers for landing files, archived inputs, warehouse tables and scratch space."""
