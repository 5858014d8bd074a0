"""DataFrame operators: projection by the model, unnesting, fitting to targets, change merging."""
