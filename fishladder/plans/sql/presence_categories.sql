-- uses: presence_labels
WITH ends AS (
    SELECT tag, presence, count(*) AS n_reads,
        any_value(configuration ORDER BY ts, seq) AS configuration,
        any_value(flow ORDER BY ts, seq) AS first_flow,
        any_value(flow ORDER BY ts DESC, seq DESC) AS last_flow
    FROM presence_labels
    GROUP BY ALL
)
SELECT *, CASE
    WHEN first_flow = 'SDB' AND last_flow = 'SDB' THEN 1
    WHEN first_flow = 'SDB' THEN 2
    WHEN first_flow IN ('100', '150') AND last_flow = 'MDB' THEN 3
    WHEN first_flow = 'MDB' AND last_flow = 'MDB' THEN 4
    WHEN first_flow = 'MDB' AND last_flow IN ('100', '150') THEN 5
    WHEN first_flow IN ('100', '150') AND last_flow IN ('100', '150') AND first_flow <> last_flow THEN 6
    WHEN first_flow IN ('100', '150') AND last_flow = 'EDB' THEN 7
    WHEN first_flow = 'EDB' AND last_flow = 'EDB' THEN 8
    WHEN first_flow = last_flow THEN 0
END AS category
FROM ends
