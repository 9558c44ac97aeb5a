"""DataFrame-to-DataFrame transforms, grouped by domain."""
