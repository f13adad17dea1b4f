-- uses: antenna_visits
SELECT row_number() OVER (ORDER BY count(*) DESC, route) AS route_rank, route,
    count(*) AS n_runs, count(DISTINCT tag) AS n_tags, count(*) / sum(count(*)) OVER () AS run_share
FROM (SELECT tag, string_agg(antenna::VARCHAR, '>' ORDER BY visit) AS route FROM antenna_visits GROUP BY tag, run)
GROUP BY route
QUALIFY route_rank <= 50
