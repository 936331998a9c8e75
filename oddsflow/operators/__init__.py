"""DataFrame-to-DataFrame operators: flatten, filter, join, aggregate, rank."""
