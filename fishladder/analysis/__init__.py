"""DataFrame transformations that compute diagnostics and statistics from operator outputs."""
