SELECT outcome,
       CASE WHEN stream.score IS NULL THEN 'corrupt' WHEN stream.score > 0.5 THEN 'alert' ELSE 'legitimate' END
           AS stream_route,
       count(*) AS requests, min(request_id) AS first_request_id
FROM judged_requests LEFT JOIN production stream ON stream.source = 'body' AND stream.row_id = request_id
GROUP BY ALL
