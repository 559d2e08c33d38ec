"""Synthetic data generation at any scale and sampling of real data, deterministic for a given seed on any cluster."""
