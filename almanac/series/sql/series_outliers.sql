-- uses: monthly_changes
WITH centred AS (
    SELECT *, change - median(change::DECIMAL(28, 6)) OVER series AS deviation FROM monthly_changes
    WINDOW series AS (PARTITION BY series_id)
    QUALIFY count(*) OVER series >= 12
), scaled AS (
    SELECT *, median(abs(deviation)) OVER (PARTITION BY series_id) AS spread FROM centred
)
SELECT series_id, month, value, change, deviation::DOUBLE / spread::DOUBLE AS score
FROM scaled
WHERE spread > 0 AND abs(deviation) > 8 * spread
