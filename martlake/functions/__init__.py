"""Column-level helpers shared by the models."""
