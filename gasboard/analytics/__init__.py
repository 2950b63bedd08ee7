"""Capacity and utilization analytics over historical readings."""
