"""DataFrame operators: layer refinement, name repair, models, reports and checks."""
