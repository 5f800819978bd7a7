WITH lenient_fields AS (
    SELECT row_id, field, kind,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') OR kind = 'DOUBLE',
              try_cast(text AS DOUBLE), NULL) AS number
    FROM json_fields WHERE source = 'message' AND row_id IN (SELECT row_id FROM parsed_messages WHERE status <> 'ok')
),
recovered AS (
    SELECT *, nullif((newbalanceOrig + amount) - oldbalanceOrg, 'NaN'::DOUBLE) AS sender_error,
           nullif((oldbalanceDest + amount) - newbalanceDest, 'NaN'::DOUBLE) AS receiver_error,
           [step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, sender_error, receiver_error,
            if(newbalanceOrig <= 0.01, 1, 0), if(receiver_error > 10000, 1, 0)] AS x
    FROM json_values
    WHERE source = 'message' AND row_id IN (
        SELECT row_id FROM lenient_fields GROUP BY row_id
        HAVING bool_and(coalesce(CASE field WHEN 'type' THEN kind = 'VARCHAR'
                                            WHEN 'step' THEN try_cast(number AS INT) = number
                                            WHEN 'amount' THEN number > 0 AND NOT isnan(number)
                                            ELSE number IS NOT NULL END, false)))
),
rescored AS (
    WITH RECURSIVE nodes AS (SELECT * FROM tree_nodes JOIN aliases USING (version) WHERE alias_name = 'produccion'),
    descent AS (
        SELECT row_id, x, tree, node FROM recovered, nodes WHERE node = 0
        UNION ALL
        SELECT row_id, x, tree, 2 * node + if(coalesce(x[position] < threshold, missing_left), 1, 2)
        FROM descent JOIN nodes USING (tree, node) WHERE feature IS NOT NULL
    )
    SELECT row_id, 1 / (1 + exp(-sum(leaf ORDER BY tree))) AS score
    FROM (SELECT row_id, tree, leaf FROM descent JOIN nodes USING (tree, node) WHERE feature IS NULL
          UNION ALL
          SELECT row_id, -1, base_margin FROM recovered, model_versions JOIN aliases USING (version)
          WHERE alias_name = 'produccion')
    GROUP BY row_id
)
SELECT topic_partition, topic_offset, 'stream_alert' AS outcome, step, type, amount, oldbalanceOrg, newbalanceOrig,
       oldbalanceDest, newbalanceDest, score AS prediction_proba
FROM routed_messages WHERE route = 'alert'
UNION ALL
SELECT topic_partition, topic_offset,
       CASE WHEN score IS NULL THEN 'unrecoverable' WHEN score > 0.5 THEN 'recovered_alert'
            ELSE 'recovered_legitimate' END,
       step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, score
FROM (SELECT row_id, topic_partition, topic_offset FROM parsed_messages WHERE status <> 'ok')
LEFT JOIN recovered USING (row_id) LEFT JOIN rescored USING (row_id)
