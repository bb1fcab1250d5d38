-- The last six months of the fetched bars, as series of their own.
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no, *
FROM fetched_year
WHERE in_last_half
