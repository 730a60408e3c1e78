-- needs: fund_dimension
-- The fund dimension.
SELECT * FROM funds
