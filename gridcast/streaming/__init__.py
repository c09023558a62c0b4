"""Structured Streaming jobs that keep warehouse tables and live feeds up to date."""
