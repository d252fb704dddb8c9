-- What each term of each product adds to a BM25 score.
-- uses: term_postings
WITH lengths AS (SELECT DISTINCT product_pk, doc_len FROM term_postings),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(*) FROM lengths) AS n, (SELECT avg(doc_len) FROM lengths) AS mean_len
    FROM term_postings
)
SELECT product_pk, term,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_len / mean_len)) AS weight
FROM counted
