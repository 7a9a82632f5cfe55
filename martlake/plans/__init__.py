"""Composition of the operators into the warehouse's models and jobs."""
