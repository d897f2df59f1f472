"""DataFrame operators: quote cleaning, quality gates, type 2 history, reports and analytics."""
