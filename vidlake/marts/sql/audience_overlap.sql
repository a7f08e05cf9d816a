-- uses: overlapping_audiences
SELECT *, shared_authors / (authors_a + authors_b - shared_authors) AS jaccard
FROM overlapping_audiences
