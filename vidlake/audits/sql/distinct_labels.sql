SELECT DISTINCT target FROM labelled_posts
