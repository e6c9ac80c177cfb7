-- Without a date range both changes are 0.
SELECT 0.0::DOUBLE AS claims_delta, 0.0::DOUBLE AS payout_delta
