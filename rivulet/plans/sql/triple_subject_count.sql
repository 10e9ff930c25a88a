-- Triples per subject; the null subject counts zero.
SELECT s, count(s) AS n FROM triples GROUP BY s
