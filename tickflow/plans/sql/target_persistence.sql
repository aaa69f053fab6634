-- Pearson correlation of the 60-bar volatility with the target over complete pairs.
WITH p AS (SELECT CASE WHEN isfinite(realized_vol_60s) THEN realized_vol_60s END AS a, CASE WHEN isfinite(sigma_future_60s) THEN sigma_future_60s END AS b FROM bar_features),
c AS (SELECT a, b FROM p WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT COUNT(*)::BIGINT AS pairs,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS correlation
FROM c
