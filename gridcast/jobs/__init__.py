"""Restartable batch jobs that read and write warehouse tables."""
