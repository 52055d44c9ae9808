"""Larder: nutrition-based clustering of a food catalogue, with job monitoring."""
