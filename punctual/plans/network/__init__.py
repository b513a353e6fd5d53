"""Connectivity between stops, stations and routes."""
