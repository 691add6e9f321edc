-- Distinct words of the word files.
WITH p AS (SELECT unnest(string_split(line, ',')) AS piece FROM word_files),
w AS (SELECT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS word FROM p)
SELECT DISTINCT word FROM w WHERE word <> ''
