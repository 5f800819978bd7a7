-- The views that the statements in this folder share.
WITH RECURSIVE

-- Transactions as filed, with NaN as null and the day taken from the file name.
filed AS NOT MATERIALIZED (
    SELECT source, row_id, file_name,
           try_strptime(regexp_extract(file_name, '^(?:data_)?(\d{4}_\d\d_\d\d)\.parquet$', 1), '%Y_%m_%d')::DATE
               AS batch_date,
           step, type,
           if(isnan(amount), NULL, amount) AS amount,
           if(isnan(oldbalanceOrg), NULL, oldbalanceOrg) AS oldbalanceOrg,
           if(isnan(newbalanceOrig), NULL, newbalanceOrig) AS newbalanceOrig,
           if(isnan(oldbalanceDest), NULL, oldbalanceDest) AS oldbalanceDest,
           if(isnan(newbalanceDest), NULL, newbalanceDest) AS newbalanceDest,
           nameOrig, nameDest, isFlaggedFraud, isFraud
    FROM (SELECT 'daily' AS source, * FROM daily_transactions
          UNION ALL BY NAME SELECT 'resent' AS source, * FROM resent_transactions
          UNION ALL BY NAME SELECT 'history' AS source, * FROM training_transactions)
),
cleaned AS NOT MATERIALIZED (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id, file_name) FROM filed WHERE batch_date IS NOT NULL GROUP BY ALL
),
incoming AS (SELECT * EXCLUDE (source) FROM filed WHERE source = 'daily'),
history AS (SELECT * EXCLUDE (source, file_name, batch_date) FROM filed WHERE source = 'history'),
bronze AS (SELECT * FROM incoming WHERE batch_date IS NOT NULL),
silver AS (SELECT * EXCLUDE (source) FROM cleaned WHERE source = 'daily'),

-- JSON texts, one row per text and core field.
messages AS (
    SELECT row_number() OVER (ORDER BY topic_partition, topic_offset) AS row_id, *
    FROM (SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL)
),
texts AS (
    SELECT source, row_id, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
    FROM (SELECT 'message' AS source, row_id, try(decode(payload)) AS text FROM messages
          UNION ALL SELECT 'body', request_id, body FROM decision_requests)
),
json_fields AS (
    SELECT *, json_type(object, '$.' || field) AS kind, object ->> ('$.' || field) AS text
    FROM texts, unnest(['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest',
                        'newbalanceDest']) WITH ORDINALITY fields(field, position)
),
json_values AS (
    SELECT source, row_id, object,
           try_cast(try_cast(object ->> 'step' AS DOUBLE) AS INT) AS step,
           object ->> 'type' AS type,
           nullif(try_cast(object ->> 'amount' AS DOUBLE), 'NaN'::DOUBLE) AS amount,
           nullif(try_cast(object ->> 'oldbalanceOrg' AS DOUBLE), 'NaN'::DOUBLE) AS oldbalanceOrg,
           nullif(try_cast(object ->> 'newbalanceOrig' AS DOUBLE), 'NaN'::DOUBLE) AS newbalanceOrig,
           nullif(try_cast(object ->> 'oldbalanceDest' AS DOUBLE), 'NaN'::DOUBLE) AS oldbalanceDest,
           nullif(try_cast(object ->> 'newbalanceDest' AS DOUBLE), 'NaN'::DOUBLE) AS newbalanceDest,
           if(json_type(object, '$.nameOrig') = 'VARCHAR', object ->> 'nameOrig', NULL) AS nameOrig,
           if(json_type(object, '$.nameDest') = 'VARCHAR', object ->> 'nameDest', NULL) AS nameDest,
           if(json_type(object, '$.isFlaggedFraud') LIKE '%INT', try_cast(object ->> 'isFlaggedFraud' AS INT), NULL)
               AS isFlaggedFraud,
           if(json_type(object, '$.isFraud') LIKE '%INT', try_cast(object ->> 'isFraud' AS INT), NULL) AS isFraud
    FROM texts
),

-- The strict reading, for messages.
parse_status AS (
    SELECT source, row_id,
           CASE WHEN any_value(object) IS NULL THEN 'malformed'
                WHEN bool_and(CASE WHEN kind IS NULL OR kind = 'NULL' OR field = 'type' THEN true
                                   WHEN field = 'step' THEN kind LIKE '%INT' AND try_cast(text AS INT) IS NOT NULL
                                   ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') END) THEN 'ok'
                ELSE 'mistyped' END AS status
    FROM json_fields GROUP BY ALL
),
readable AS (
    SELECT * EXCLUDE (object, status) FROM json_values JOIN parse_status USING (source, row_id) WHERE status = 'ok'
),
parsed_messages AS (
    SELECT * EXCLUDE (source) REPLACE (if(coalesce(octet_length(payload), 0) = 0, 'empty', status) AS status)
    FROM messages JOIN parse_status USING (row_id) LEFT JOIN readable USING (source, row_id)
    WHERE source = 'message'
),

-- The lenient reading, for requests.
request_faults AS (
    SELECT row_id, object, position,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') OR kind = 'DOUBLE',
              try_cast(text AS DOUBLE), NULL) AS number,
           field || CASE WHEN kind IS NULL THEN ':absent'
                         WHEN field = 'type' THEN if(kind = 'VARCHAR', NULL, ':wrong_type')
                         WHEN number IS NULL THEN ':wrong_type'
                         WHEN field = 'step' AND try_cast(number AS INT) IS DISTINCT FROM number THEN ':wrong_type'
                         WHEN field = 'amount' AND (number <= 0 OR isnan(number)) THEN ':not_positive' END AS fault
    FROM json_fields WHERE source = 'body'
),
request_errors AS (
    SELECT row_id,
           if(any_value(object) IS NULL, ['body:malformed'],
              coalesce(list(fault ORDER BY position) FILTER (fault IS NOT NULL), [])) AS errors
    FROM request_faults GROUP BY ALL
),
valid_requests AS (
    SELECT * EXCLUDE (object, errors) REPLACE ('request' AS source)
    FROM json_values JOIN request_errors USING (row_id) WHERE source = 'body' AND len(errors) = 0
),

-- Everything that can be scored, with its ten features as the list x.
feature_names AS (
    SELECT * FROM unnest(['step', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest',
                          'errorBalanceOrig', 'errorBalanceDest', 'is_account_empty', 'is_error_destiny_suspicious'])
        WITH ORDINALITY names(feature, position)
),
featured AS NOT MATERIALIZED (
    SELECT source, row_id,
           nullif((newbalanceOrig + amount) - oldbalanceOrg, 'NaN'::DOUBLE) AS errorBalanceOrig,
           nullif((oldbalanceDest + amount) - newbalanceDest, 'NaN'::DOUBLE) AS errorBalanceDest,
           if(newbalanceOrig <= 0.01, 1, 0)::TINYINT AS is_account_empty,
           if(errorBalanceDest > 10000, 1, 0)::TINYINT AS is_error_destiny_suspicious,
           [step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
            errorBalanceOrig, errorBalanceDest, is_account_empty, is_error_destiny_suspicious] AS x
    FROM (SELECT * FROM filed UNION ALL BY NAME SELECT * FROM readable UNION ALL BY NAME SELECT * FROM valid_requests)
),

-- The registry, and every row's walk down every tree of every version.
aliases AS (SELECT alias_name, arg_max(version, (set_at, change_id)) AS version FROM model_aliases GROUP BY ALL),
tree_nodes AS (
    SELECT * FROM (SELECT version, unnest(nodes, recursive := true) FROM model_versions)
    LEFT JOIN feature_names USING (feature)
),
walks AS (
    SELECT source, row_id, x, version, tree, node FROM featured, tree_nodes WHERE node = 0
    UNION ALL
    SELECT source, row_id, x, version, tree, 2 * node + if(coalesce(x[position] < threshold, missing_left), 1, 2)
    FROM walks JOIN tree_nodes USING (version, tree, node) WHERE feature IS NOT NULL
),
leaves AS (
    SELECT source, row_id, version, tree, leaf
    FROM walks JOIN tree_nodes USING (version, tree, node) WHERE feature IS NULL
    UNION ALL SELECT source, row_id, version, -1, base_margin FROM featured, model_versions
),
scores AS (
    SELECT source, row_id, version, sum(leaf ORDER BY tree) AS margin, 1 / (1 + exp(-margin)) AS score
    FROM leaves GROUP BY source, row_id, version
),
alias_scores AS (SELECT * FROM scores JOIN aliases USING (version)),
production AS (SELECT * EXCLUDE (alias_name) FROM alias_scores WHERE alias_name = 'produccion'),
challenger AS (SELECT * EXCLUDE (alias_name) FROM alias_scores WHERE alias_name = 'challenger'),

scored_silver AS (SELECT * FROM silver JOIN production USING (row_id) WHERE source = 'daily'),
scored_history AS (
    SELECT * FROM history JOIN production USING (row_id) WHERE source = 'history' AND isFraud IN (0, 1)
),
routed_messages AS (
    SELECT *, CASE WHEN status <> 'ok' THEN 'corrupt' WHEN score > 0.5 THEN 'alert' ELSE 'legitimate' END AS route
    FROM parsed_messages LEFT JOIN (SELECT * FROM production WHERE source = 'message') USING (row_id)
),
judged_requests AS (
    SELECT *, type IN ('TRANSFER', 'CASH_OUT') AS is_risky, round_even(score, 6) AS rounded,
           CASE WHEN score IS NULL THEN 'REJECTED' WHEN NOT is_risky THEN 'SAFE TYPE'
                WHEN rounded > 0.5 THEN 'FRAUD' ELSE 'NOT FRAUD' END AS outcome
    FROM decision_requests LEFT JOIN (valid_requests JOIN production USING (source, row_id)) ON row_id = request_id
),

-- Quality per version on the labelled history, on all labelled silver rows and on each day of them.
ranked AS (
    SELECT *, avg(isFraud) OVER (PARTITION BY data_set, version ORDER BY score DESC) AS precision_here,
           sum(1 - isFraud) OVER (PARTITION BY data_set, version ORDER BY score)
               - sum(1 - isFraud) OVER (PARTITION BY data_set, version, score) / 2 AS others_beaten
    FROM (SELECT 'history' AS source, row_id, isFraud, 'history' AS data_set FROM history
          UNION ALL SELECT 'daily', row_id, isFraud, unnest(['silver', batch_date::VARCHAR]) FROM silver)
    JOIN scores USING (source, row_id)
    WHERE isFraud IN (0, 1)
),
quality AS (
    SELECT data_set, version,
           count(*) FILTER (isFraud = 1 AND score > 0.5) AS tp,
           count(*) FILTER (isFraud = 0 AND score > 0.5) AS fp,
           count(*) FILTER (isFraud = 1 AND score <= 0.5) AS fn,
           count(*) FILTER (isFraud = 0 AND score <= 0.5) AS tn,
           tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall,
           5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
           coalesce(avg(precision_here) FILTER (isFraud = 1), 0) AS average_precision,
           avg(others_beaten) FILTER (isFraud = 1) / nullif(fp + tn, 0) AS roc_auc
    FROM (SELECT unnest(['history', 'silver']) AS data_set UNION SELECT batch_date::VARCHAR FROM silver)
    JOIN (SELECT version FROM model_versions) ON true
    LEFT JOIN ranked USING (data_set, version)
    GROUP BY data_set, version
),
production_quality AS (SELECT * FROM quality JOIN aliases USING (version) WHERE alias_name = 'produccion')
