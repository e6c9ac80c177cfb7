-- Published claims: every row, every column but the label.
SELECT * EXCLUDE (is_fraud) FROM claims_master
