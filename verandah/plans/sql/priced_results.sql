-- The rows of the table `history` that the price marts cover.
SELECT * FROM history
WHERE price IS NOT NULL AND state IS NOT NULL
  AND result NOT IN ('AUWD', 'AUVB', 'PTSW', 'PTLA', 'AUPI', 'AUHB')
