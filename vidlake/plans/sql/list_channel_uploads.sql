-- uses: uploads
SELECT * FROM uploads
