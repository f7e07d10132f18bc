-- uses: priority_map_points, score_breakdown, monthly_climate_trend, recommendation_cards, forecast_calendar
WITH shown AS (
    FROM forecast_calendar
    WHERE country_code IN (
        SELECT country_code FROM deployment_targets ORDER BY deployment_priority_rank, country_code LIMIT 3
    )
)
SELECT 'regional_kpis' AS dataset, 1::BIGINT AS row_count
UNION ALL SELECT 'priority_map_points', count(*) FROM priority_map_points
UNION ALL SELECT 'score_breakdown', count(*) FROM score_breakdown
UNION ALL SELECT 'top_target_forecasts', count(*) FROM shown
UNION ALL SELECT 'forecast_interval_band', 2 * count(*) FROM shown WHERE NOT is_historical
UNION ALL SELECT 'monthly_climate_trend', count(*) FROM monthly_climate_trend
UNION ALL SELECT 'recommendation_cards', count(*) FROM recommendation_cards
