-- uses: presence_labels, presence_categories
WITH screened AS (
    SELECT labels.*, category, last_flow, CASE
        WHEN labels.configuration IS DISTINCT FROM presence_categories.configuration THEN 'configuration_changed'
        WHEN EXISTS (
            SELECT 1 FROM excluded_pairs pair WHERE pair.tag = labels.tag AND pair.configuration = labels.configuration
        ) THEN 'excluded_pair'
    END AS shared_fate
    FROM presence_labels labels JOIN presence_categories USING (tag, presence)
)
SELECT *,
    coalesce(shared_fate, if(category IN (0, 2, 3, 4, 5, 6, 7), 'kept', 'category')) AS attempt_rate_fate,
    coalesce(shared_fate, if(category = 0, 'kept', 'category')) AS video_fate,
    coalesce(shared_fate, CASE
        WHEN (category IN (0, 2, 3, 5, 6, 7)) IS NOT TRUE THEN 'category'
        WHEN flow IN ('MDB', 'EDB') THEN 'buffer'
        WHEN category = 6 AND flow = last_flow THEN 'second_trial'
        ELSE 'kept'
    END) AS max_ascent_fate
FROM screened
