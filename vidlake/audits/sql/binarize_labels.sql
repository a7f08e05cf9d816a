SELECT *, CASE WHEN target = 4 THEN 1 ELSE 0 END AS target_new FROM labelled_posts
