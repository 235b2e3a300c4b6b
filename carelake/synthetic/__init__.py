"""Synthetic tables that can be shared in place of real data, with privacy and fidelity reporting."""
