-- Each client's first row in the first-purchase file.
SELECT * FROM raw_first_purchases QUALIFY line_no = min(line_no) OVER (PARTITION BY client_id)
