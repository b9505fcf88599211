"""DataFrame-in, DataFrame-out jobs over the staffing tables."""
