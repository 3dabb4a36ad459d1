"""Column expressions: distances, grid cells, distance bands, colours and feed entries."""
