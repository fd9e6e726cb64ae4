"""Warehouse building blocks: dimensions, facts, quality checks, histories, graphs, sketches."""
