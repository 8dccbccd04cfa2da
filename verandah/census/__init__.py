"""Decode census cubes from SDMX-JSON messages into figures by postcode."""
