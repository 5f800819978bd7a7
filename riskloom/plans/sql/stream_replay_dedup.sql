SELECT topic_partition, topic_offset, sent_at AS first_sent_at, max(sent_at) OVER same AS last_sent_at,
       count(*) OVER same AS copies, nameDest, amount, score AS prediction_proba
FROM routed_messages
WHERE route = 'alert'
WINDOW same AS (
    PARTITION BY step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, nameOrig, nameDest
)
QUALIFY row_number() OVER (same ORDER BY sent_at, topic_partition, topic_offset) = 1
