-- uses: silver_transform
SELECT * FROM silver_transform WHERE provider = 'EASYENTRY'
