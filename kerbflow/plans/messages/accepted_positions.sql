-- The positions that are not rejected.
SELECT * FROM position_parse WHERE reject_reason IS NULL
