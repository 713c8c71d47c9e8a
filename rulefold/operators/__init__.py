"""DataFrame operators: rules as projections, rule sets, reshaping, analytics, merges and joins."""
