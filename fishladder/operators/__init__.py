"""DataFrame transformations for each pipeline step, from raw lines to exports."""
