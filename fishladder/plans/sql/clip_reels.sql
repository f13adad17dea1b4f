-- uses: video_clips
WITH reel_starts AS (
    SELECT DISTINCT trial, video_start, clip_start_s AS reel_start_s
    FROM video_clips own
    WHERE NOT EXISTS (
        SELECT 1 FROM video_clips other
        WHERE other.trial = own.trial AND other.video_start = own.video_start
            AND other.clip_start_s < own.clip_start_s AND own.clip_start_s <= other.clip_end_s
    )
)
SELECT clips.trial, clips.video_start,
    row_number() OVER (PARTITION BY clips.trial, clips.video_start ORDER BY reel_start_s) AS reel,
    reel_start_s, max(clip_end_s) AS reel_end_s, count(*) AS n_clips, count(DISTINCT tag) AS n_tags
FROM video_clips clips ASOF JOIN reel_starts reels
    ON clips.trial = reels.trial AND clips.video_start = reels.video_start AND clip_start_s >= reel_start_s
GROUP BY clips.trial, clips.video_start, reel_start_s
