"""DataFrame operators: grids, tile covers, requests, filters, proximity and grouping."""
