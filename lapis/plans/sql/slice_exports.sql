-- uses: exports
-- Default overview slice: three greatest years, first five destination names, every product.
SELECT * FROM exports
WHERE year IN (SELECT DISTINCT year FROM exports ORDER BY year DESC LIMIT 3)
  AND country IN (SELECT DISTINCT country FROM exports WHERE country IS NOT NULL ORDER BY country LIMIT 5)
  AND product IS NOT NULL
