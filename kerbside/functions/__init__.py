"""Column expressions: time parsing, map projections, tile and grid maths, geometry."""
