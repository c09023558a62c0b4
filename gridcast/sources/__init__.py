"""Readers that parse landed CSV, HTML and GeoJSON files and the load feed into typed rows."""
