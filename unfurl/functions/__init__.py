"""Column-expression helpers: path resolution, composite expansion and value conversions."""
