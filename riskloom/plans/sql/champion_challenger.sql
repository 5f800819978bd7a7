SELECT batch_date,
       count(*) FILTER (champion.score > 0.5 AND challenger.score > 0.5) AS both_flag,
       count(*) FILTER (champion.score > 0.5 AND challenger.score <= 0.5) AS production_only,
       count(*) FILTER (champion.score <= 0.5 AND challenger.score > 0.5) AS challenger_only,
       count(*) FILTER (champion.score <= 0.5 AND challenger.score <= 0.5) AS neither_flags,
       avg(abs(champion.score - challenger.score)) AS mean_gap, max(abs(champion.score - challenger.score)) AS max_gap
FROM scored_silver champion JOIN challenger USING (source, row_id)
GROUP BY batch_date
