"""DataFrame operators of the estimator and of context ranking."""
