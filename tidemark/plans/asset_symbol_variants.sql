-- Per asset, distinct symbol texts and distinct cleaned symbols.
SELECT id, count(*) AS "rows", count(DISTINCT symbol) AS symbols,
       count(DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))) AS cleaned_symbols
FROM lake_ticks WHERE id IS NOT NULL AND symbol IS NOT NULL GROUP BY id
