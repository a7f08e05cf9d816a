SELECT *, 1 AS target_new FROM labelled_posts WHERE target = 4
