-- The product query's c1.word2 is an integer where the target declares text.
SELECT false AS accepted, 'c1.word2' AS field
