-- uses: resilience_scores
WITH standings AS (
    SELECT country_code, year, resilience_priority_score AS score,
           (rank() OVER (PARTITION BY year ORDER BY score DESC))::INT AS place,
           if(score < 30, 'LOW', if(score < 50, 'MEDIUM', if(score < 70, 'HIGH', 'CRITICAL'))) AS tier
    FROM resilience_scores
)
SELECT this.country_code, this.year, this.score AS resilience_priority_score, this.place AS year_rank,
       this.tier AS priority_tier, earlier.place AS previous_rank, earlier.tier AS previous_tier,
       (this.score - earlier.score)::DECIMAL(18, 2) AS score_change
FROM standings AS this
LEFT JOIN standings AS earlier ON earlier.country_code = this.country_code AND earlier.year = this.year - 1
