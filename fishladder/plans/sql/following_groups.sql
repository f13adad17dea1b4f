-- uses: plain_attempts, following_pairs
WITH RECURSIVE links (tag, partner) AS (
    SELECT leader_tag, follower_tag FROM following_pairs
    UNION
    SELECT follower_tag, leader_tag FROM following_pairs
), reached (tag, member) AS (
    SELECT DISTINCT tag, tag FROM plain_attempts
    UNION
    SELECT reached.tag, partner FROM reached JOIN links ON links.tag = member
)
SELECT tag, min(member) AS group_tag, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.tag = reached.tag) AS n_partners
FROM reached
GROUP BY tag
