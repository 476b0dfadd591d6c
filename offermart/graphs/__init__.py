"""Graph traversal reports: product hierarchies, listing lineages and seller competition groups."""
