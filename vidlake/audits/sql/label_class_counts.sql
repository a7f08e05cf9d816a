SELECT
    label AS target,
    (SELECT count(*) FROM labelled_posts AS post WHERE post.target = label) AS post_count,
    (SELECT count(*) FROM labelled_posts) AS total_count
FROM (VALUES (0), (2), (4)) AS classes(label)
