"""DataFrame-to-DataFrame operators: marts, linkage, codes, quality, limits."""
