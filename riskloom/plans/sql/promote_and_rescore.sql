SELECT row_id, batch_date, before.version AS old_version, after.version AS new_version,
       before.score AS old_score, after.score AS new_score,
       if(after.score > 0.5, 'raised', 'withdrawn') AS verdict_change
FROM scored_silver before JOIN challenger after USING (source, row_id)
WHERE (before.score > 0.5) <> (after.score > 0.5)
