SELECT DISTINCT tag, trial FROM roster WHERE tag IS NOT NULL AND trial IS NOT NULL
