"""Regression models, one per area and horizon, trained and scored as Spark jobs."""
