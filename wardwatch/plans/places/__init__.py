"""Analyses by position on the map, which ignore neighborhood names and borders."""
