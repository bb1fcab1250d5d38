-- Only the bars with an entry or an exit, numbered anew. On all others the all-in account stands still.
SELECT * REPLACE (row_number() OVER (PARTITION BY id ORDER BY bar_no) AS bar_no) FROM all_flags WHERE enter OR exit_flag
