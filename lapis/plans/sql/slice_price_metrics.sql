-- uses: appreciation
-- Default price slice: every non-null product, every category.
SELECT * FROM appreciation WHERE product IS NOT NULL
