-- Merging load by load must end where one full build does.
-- uses: silver_transform
SELECT * FROM silver_transform
