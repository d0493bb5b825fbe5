"""DataFrame-to-DataFrame operators: batch tools, merges, histories, checks."""
