"""Operators on saved 3-D meshes: elements on a grid, each linked to its corner nodes."""
