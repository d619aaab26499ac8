"""Stateless DataFrame transformations that write nothing except checkpoints."""
