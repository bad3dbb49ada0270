"""Spatial analyses of accidents by road position and geographic coordinates."""
