-- uses: presence_labels
SELECT *, 0 AS category FROM presence_labels QUALIFY count(trial) OVER (PARTITION BY tag, presence) > 0
