-- Each board's rows of its most recent run.
WITH h AS (SELECT * FROM {{scheduled_rankings}} AS r)
SELECT * FROM h WHERE processing_time = (SELECT max(processing_time) FROM h AS x WHERE x.board = h.board)
